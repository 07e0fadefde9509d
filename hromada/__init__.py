"""hromada: municipal budget analytics on Apache Spark.

The package turns raw monthly budget-execution feeds of local budgets (income,
expense, financing and credit ledgers, amounts year to date) into per-community
statements, fiscal indicators and comparison reports. Every operator is a
function from DataFrames to DataFrames built from Spark's own expressions, so
the same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   – feed specifications, typed reads, lookups and sinks.
* ``functions`` – column expressions: periods, money, text labels.
* ``operators`` – DataFrame transformations (ingest, classification,
  statements, comparisons, waterfall, data-quality checks, forecasts).
* ``plans``     – end-to-end jobs that read a folder of tables and return the
  result of one report.
* ``streaming`` – Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"
