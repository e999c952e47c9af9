"""Readers of the records store and of uploaded CSV files."""
