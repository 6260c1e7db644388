"""Runnable jobs over a folder of landed tables.

Every job takes a SparkSession and the folder that holds the raw tables
(``customer_snapshots``, ``product_snapshots``, ``invoice_snapshots`` and
``load_controls``, one Parquet table each) and returns a DataFrame.  Jobs
that need storage write under the session's checkpoint folder
(``spark.checkpoint.dir``), each run in a fresh subfolder.
"""
