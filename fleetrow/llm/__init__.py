"""Operators that turn raw documents into training data.

Each module holds one operator on DataFrames and, below it, the job that applies
the operator to the ``documents`` or ``embeddings`` table of a folder.
"""
