"""Column functions: JVM-side expressions that Catalyst can fold, push and code-generate."""
