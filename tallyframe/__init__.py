"""tallyframe: expense-ledger analytics and city-weather enrichment on Apache Spark.

The library is a set of functions from DataFrames to DataFrames, with I/O kept
at the edges:

* ``functions``  column expressions (dates, money, text, JSON, CSV fields)
* ``operators``  table operators built from those expressions
* ``sources``    readers and writers (Parquet tables, CSV ledgers, HTML reports,
                 versioned current-state tables, JDBC, HTTP lookups)
* ``plans``      the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming``  Structured Streaming forms of ingestion and running totals
"""

__version__ = "0.1.0"
