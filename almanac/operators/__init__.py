"""DataFrame -> DataFrame operators.  All are lazy and built from Spark's own
expressions; none collects rows or changes session settings."""
