"""Column expressions that are independent of any table and run natively in the JVM."""
