"""The exam-score application: predefined reports and jobs over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also
accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
