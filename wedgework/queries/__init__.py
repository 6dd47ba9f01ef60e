"""Built-in queries over a directory of the tables defined in ``wedgework.sources.tables``.

Each query takes (spark, data_dir) and returns a DataFrame. Where the result is expressible in SQL,
an adjacent constant holds a DuckDB reference query that follows the definition rather than the
Spark plan. The tests compare the two.
"""
