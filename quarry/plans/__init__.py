"""Named jobs. Each takes ``(spark, root)``, reads the tables stored under
``root`` with their declared schemas and returns a DataFrame. Jobs that
write tables put them in a run database under the session's checkpoint
directory and return the table read back. Constants ending in ``_SQL`` state
the same result as DuckDB SQL over views named like the tables."""
