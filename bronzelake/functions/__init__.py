"""Column expressions: URL classification, strict casts and text checks, all JVM built-ins."""
