"""Column expressions: built-in Spark SQL functions only, so they stay in codegen."""
