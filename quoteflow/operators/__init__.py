"""``DataFrame -> DataFrame`` operators; each one composes Spark's built-in relational operators."""
