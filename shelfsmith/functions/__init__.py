"""Column expressions for the chain's codes and calendars. All are built from native Spark functions."""
