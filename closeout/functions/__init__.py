"""Column expressions for the purchasing domain. All are built-in Spark expressions; none is a UDF."""
