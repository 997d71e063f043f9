"""Column -> Column building blocks. Everything here stays a built-in Spark
expression, so it runs inside whole-stage codegen with no Python worker."""
