"""Scalar SQL expression builders that use only Spark built-in functions.

Each helper takes a Spark SQL expression string, usually a column name, and returns another. The result
therefore works in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``, and a deeply nested expression
needs only one JVM call. No helper depends on the session's ANSI mode or time zone.
"""
