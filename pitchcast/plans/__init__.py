"""The named jobs. Each is a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Jobs that must leave
files behind (clean tables, models, quarantine, index) write below the shared
folder named by ``spark.checkpoint.dir``, one fresh sub-folder per run.
"""
