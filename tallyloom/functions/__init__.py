"""Column expressions composed from built-in Spark functions, with no Python UDFs."""
