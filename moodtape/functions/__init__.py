"""Column expressions that use no Python UDFs and do not depend on the session time zone."""
