"""Ready-to-run jobs over a folder of Parquet tables, one function per report.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the tables are
read from ``<tables_dir>/<name>.parquet``.
"""
