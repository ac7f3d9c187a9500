"""Column expressions for text, record parsing, masking and timestamps. All of them run in the JVM."""
