"""Column -> Column expressions. All run inside the JVM except the stemmer."""
