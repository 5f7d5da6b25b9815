"""Column expressions shared by the batch and streaming jobs. All of them run in the JVM."""
