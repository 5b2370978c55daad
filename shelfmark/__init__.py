"""Catalog repricing and shopping-feed publishing for online book stores, on Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, ``sources``
handles I/O, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

__version__ = "0.1.0"
