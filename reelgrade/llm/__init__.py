"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames; ``reports`` runs them on a directory of tables. Output
columns overwrite input columns of the same name, and extra input columns never affect the output.
Nothing else in the library depends on this subpackage.
"""
