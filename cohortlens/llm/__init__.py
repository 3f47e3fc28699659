"""Operators that prepare text for language-model training.

Each module holds one operator: it takes DataFrames, returns DataFrames and can
be used on its own. ``jobs`` applies the operators to the tables of a folder.
"""
