"""Column expressions that several packages share. All of them are built-in functions and stay in the JVM."""
