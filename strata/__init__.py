"""strata: DataFrame jobs for dimensional warehouse loading, table cleaning and
profiling, and post text preprocessing and sentiment, all running on Spark.

Modules:
  sources    readers and writers (declared-schema scans, delimited text, CSV export,
             JDBC import, warehouse tables)
  functions  column expressions (dates, money, text normalisation)
  operators  reusable DataFrame -> DataFrame building blocks (cleaning, profiling,
             surrogate keys, slowly changing dimensions, key lookups, text, models)
  plans      the jobs a data team runs, each taking (spark, data_dir)
  streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
