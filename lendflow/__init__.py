"""lendflow: a PySpark engine for loan-default data work.

The package ingests raw loan-applicant feeds, cleans and standardises them,
upserts them delivery by delivery into key-checked staging tables, joins them
into one labelled feature row per loan application, and trains, evaluates and
applies default-prediction models.  Every step is a Spark job over whole
tables: column expressions, joins, grouped aggregations and windows.
"""

__version__ = "0.1.0"
