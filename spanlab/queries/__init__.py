"""Predefined queries over a folder of the Parquet tables in ``spanlab.schemas.TABLE_SCHEMAS``.

Each query takes ``(spark, tables)``, uses the default settings and returns a DataFrame. Side
outputs, such as quarantined rows, are written to a new folder under ``spark.checkpoint.dir``;
call the operators and jobs directly to configure settings and output folders.

Constants ending in ``_SQL`` hold the DuckDB equivalent of the preceding query. The tests compare
the results of the two.
"""
