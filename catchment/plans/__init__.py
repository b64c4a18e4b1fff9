"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output accept ``out_dir``. If it is omitted, they write under ``spark.checkpoint.dir``.
The area of interest is all market areas, unless ``aoi_layer`` names an uploaded polygon layer.
"""
