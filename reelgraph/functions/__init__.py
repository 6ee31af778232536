"""Column expressions shared by the operators. All are built-in functions that stay in the JVM."""
