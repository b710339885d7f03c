"""Queries and jobs.  Each public query takes ``(spark, folder)``, where the
folder holds the project's tables, and returns a DataFrame."""
