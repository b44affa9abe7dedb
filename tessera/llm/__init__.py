"""Corpus preparation for language-model training: counting, filtering, de-duplication, mixing, formats."""
