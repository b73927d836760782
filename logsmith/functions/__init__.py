"""Column expressions built only from Spark's built-in functions.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside the JVM,
inside whole-stage code generation, and Catalyst drops whatever a query does
not select.
"""
