"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet file per input table (``<name>.parquet``).
"""
