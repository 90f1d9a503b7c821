"""Operators for preparing language-model training text.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and the job that applies it to the stored corpus tables.
"""
