"""quarry: warehouse-style table building, loading and query-log analysis on Spark.

Modules:
  sources    reading tables and streams with declared schemas; catalog writes,
             staging and scratch tables
  functions  column functions with the string, number, hashing and clock
             semantics the jobs need
  operators  DataFrame-to-DataFrame building blocks: version resolution,
             constraint checks, gap-free numbering, relational helpers,
             storage layout and trace analytics
  plans      named jobs ``job(spark, root)`` that read the tables under ``root``
             and return a DataFrame
  streaming  Structured Streaming jobs over the trace and the login log
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
