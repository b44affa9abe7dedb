"""Multi-step jobs that write stores and append catalogue rows."""
