"""Builders for scalar Spark SQL expressions.

Each function takes column names or expressions as SQL strings and returns a SQL string, so the results can be composed
and used in ``selectExpr``, ``where``, ``functions.expr`` and ``spark.sql``. They use built-in functions only, never
raise on malformed values in ANSI mode and do not depend on the session time zone.
"""
