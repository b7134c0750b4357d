"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library imports this subpackage. `queries` applies each operator to the standard tables.
"""
