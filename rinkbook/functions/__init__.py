"""Column expressions that use only built-in Spark functions. Invalid input gives null instead of an error."""
