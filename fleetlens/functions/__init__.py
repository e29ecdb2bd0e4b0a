"""Column builders: parsing, rules, texts and matrix arithmetic, all JVM-side expressions."""
