"""Row-level expressions. Each takes column names and returns a Column that runs inside the JVM."""
