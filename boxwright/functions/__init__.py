"""Column expressions for text, paths, boxes and classes. All of them run in the JVM."""
