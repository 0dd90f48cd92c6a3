"""Column expressions shared by the jobs: text cleaning, numeric parsing,
JSON field access, path parsing and surrogate keys. All are built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation."""
