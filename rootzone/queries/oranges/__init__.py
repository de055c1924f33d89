"""Ingestion jobs, tables, data quality reports and analyses for the orange tree data."""
