"""Column expressions that use only Spark built-ins, avoiding Python UDFs."""
