"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own docstring: what it takes, what it returns and what it
does with NULLs, empty texts and repeated rows. ``queries`` applies them to a folder of tables.
"""
