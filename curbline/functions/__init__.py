"""Scalar SQL expression builders.

They take and return Spark SQL expression strings, so one definition works with ``where``,
``selectExpr``, ``F.expr`` and ``spark.sql``, and a whole expression reaches the JVM in a single
call. None of them depends on the session's time zone or ANSI mode.
"""
