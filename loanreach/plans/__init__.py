"""Batch jobs and reports. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with a reference implementation in
DuckDB SQL, which the tests compare against the job's output.
"""
