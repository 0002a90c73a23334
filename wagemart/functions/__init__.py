"""Column expressions for text, money and years of experience. All run inside the JVM."""
