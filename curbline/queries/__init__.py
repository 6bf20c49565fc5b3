"""Predefined queries over a data directory, using default parameters.

A query is a function ``(spark, data_dir) -> DataFrame``; see ``sources.tables.Tables`` for the
directory layout. Queries that write output use a new directory under ``spark.checkpoint.dir``. To
customise paths or thresholds, call the underlying operator or job directly.

Queries expressible in plain SQL have a DuckDB reference query of the same name in their package.
"""
