"""DataFrame -> DataFrame building blocks. Each takes and returns Spark DataFrames."""
