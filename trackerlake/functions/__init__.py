"""Column expressions. All are built from Spark built-ins and run inside the JVM."""
