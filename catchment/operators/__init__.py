"""Reusable DataFrame transformations.

A point table has ``lon`` and ``lat``, a polygon table has ``rings`` and a line table has
``paths``, all in WGS84 degrees. Column names that start with an underscore are reserved.
"""
