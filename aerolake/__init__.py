"""aerolake: daily air-quality measurements as Spark DataFrame jobs.

The package fetches per-day, per-station measurements within a request
budget, lands them as partitioned Parquet, loads day-partitioned warehouse
tables with a version log, reads those tables as of any earlier version, and
derives daily averages and data-quality reports.

Layout:
    functions/  column expressions (local days, formula codes, response bodies)
    sources/    table schemas, the landing store and the versioned warehouse
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs that read a folder of tables and return a DataFrame
    streaming/  Structured Streaming versions of the landing and averaging jobs
"""

__version__ = "0.1.0"
