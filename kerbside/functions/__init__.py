"""Column expressions for names, times, task paths and CSV text. All of them run natively in the JVM."""
