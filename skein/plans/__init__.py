"""Ready-made jobs: each is a function of (spark, tables_dir) that reads named Parquet tables
and returns its result as a DataFrame, with a SQL statement of the result where one exists."""
