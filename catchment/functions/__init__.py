"""Builders of Spark SQL expression strings for ``selectExpr``, ``where`` and ``F.expr``.

Arguments are column names or other expressions. All expressions are evaluated in the JVM.
"""
