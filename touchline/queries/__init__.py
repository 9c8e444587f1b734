"""Built-in queries and jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains the plain SQL equivalent of each query.
"""
