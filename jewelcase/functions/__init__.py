"""Column expressions for prices, text and fingerprints. All of them run in the JVM."""
