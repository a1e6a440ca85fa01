"""Operators that prepare text, vectors and conversations for language-model training.

Each module holds one operator with a general interface; `queries` applies them
to a folder of tables.  Nothing else in the library imports this package.
"""
