"""The jobs: each public query function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one Parquet dataset per input table.  Jobs that
publish tables write them into a fresh database under the session's shared work
folder (``spark.checkpoint.dir``) and return what they read back.
"""
