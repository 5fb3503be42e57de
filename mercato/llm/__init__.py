"""Operators that prepare text, vectors and web archives for language-model training.

Each module holds one operator with a general interface and the job that applies it to the tables
of a folder. Nothing else in the package imports this subpackage.
"""
