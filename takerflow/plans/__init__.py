"""Named jobs and reports that serve as the library and CLI entry points.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
also take ``output_dir``. Reuse it to resume or rerun a job; if omitted, a new directory under
``spark.checkpoint.dir`` is used. Input tables are never modified.
"""
