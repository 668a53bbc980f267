"""Column expressions. All run in the JVM, never fail on bad input and ignore the session time zone."""
