"""Row-level expressions. All are built-in Spark functions and run in the JVM."""
