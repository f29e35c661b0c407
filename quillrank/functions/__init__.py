"""Column expressions over record text and names; all of them run inside the JVM."""
