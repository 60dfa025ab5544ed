"""Queries as functions of (spark, folder of tables), and the batch jobs that write tables."""
