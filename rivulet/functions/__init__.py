"""Column expressions shared by the jobs.  All are built-in Spark SQL
expressions, so they run inside whole-stage code generation (or, for the
higher-order functions, in the JVM) and never call Python per row."""
