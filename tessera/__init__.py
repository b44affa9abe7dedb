"""tessera: geographic feature analytics as Spark DataFrame jobs.

A feature table holds one row per geographic feature: its attributes, a
``geom`` struct (type plus parts of x/y vertices) and, once ingested, flat
bounding-box columns ``xmin, ymin, xmax, ymax`` and a vertex count
``npoints``.  Every operator in this package is a DataFrame transformation
(joins, aggregates, windows, explodes) planned by Catalyst; Python runs only
inside Arrow-batched tasks where an encoder is needed (PNG, shapefile).
"""

__version__ = "0.1.0"
