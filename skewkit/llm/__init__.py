"""Operators that turn a corpus of documents into training data.

Each module holds one operator and the job that applies it to a stored table.
Operators take and return DataFrames and name the id and text columns as
arguments; other columns pass through untouched.
"""
