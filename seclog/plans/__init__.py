"""Jobs over the input tables: each function takes ``(spark, root)``, where
``root`` is the folder holding the tables, and returns the job's result as a
DataFrame. Constants ending in ``_SQL`` state the same result in DuckDB SQL
over the tables, for testing."""
