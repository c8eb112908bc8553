"""Column expressions for text, tokens and n-grams. They all run inside the JVM."""
