"""Column expressions composed only of Spark built-ins, so all evaluation stays in the JVM."""
