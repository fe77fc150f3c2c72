"""tessera: warehouse, stock, text and stream analytics written as Spark jobs.

The package is a set of plain functions from DataFrames to DataFrames, grouped by layer:

- ``functions``: Column expressions (money in cents, day-month-year dates, word splitting,
  web-log fields, null tokens).
- ``operators``: generic relational building blocks (filters, joins, rankings, merges,
  integrity checks, surrogate keys).
- ``sources``: file formats, warehouse tables and JDBC databases.
- ``plans``: the jobs themselves, one function per report or load, each also available as
  ``run_<name>(spark, data_dir)`` over a folder of Parquet tables.
- ``streaming``: Structured Streaming jobs over a text feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
