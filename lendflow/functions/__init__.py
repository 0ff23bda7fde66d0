"""Column expressions: value cleaning and fuzzy category scoring.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside the JVM on whole tables.
"""
