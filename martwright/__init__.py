"""martwright: turn messy census, incident, sales and catalog files into checked
warehouse tables and data marts with Spark DataFrames.

Sub-packages:

* ``functions``  column expressions (name folding, token trimming, exact rounding, dates)
* ``sources``    typed readers for Parquet, CSV and JSON catalogs, and the versioned table store
* ``operators``  reusable DataFrame transforms (cleaning, de-duplication, checks, joins, aggregates)
* ``plans``      the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming``  Structured Streaming jobs that audit, propagate and upsert arriving rows
"""

__version__ = "0.1.0"
