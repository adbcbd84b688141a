"""DataFrame-to-DataFrame operators: each takes and returns Spark DataFrames
with the business constants as parameters, and knows nothing about where
its inputs live."""
