"""Named jobs over a folder of raw exports. Each job is a function
``(spark, data_dir) -> DataFrame``; DuckDB statements of the exactly-defined
results sit beside the jobs as module constants (used by the tests)."""
