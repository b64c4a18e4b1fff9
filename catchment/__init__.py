"""Geographic feature engineering for retail, on Apache Spark.

``functions`` builds SQL expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables, and ``plans`` and ``streaming`` contain the runnable jobs.
"""

__version__ = "0.2.0"
