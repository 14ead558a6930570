"""Column expressions: cleaning, parsing, classification, URL rules and display text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs on the JVM.
"""
