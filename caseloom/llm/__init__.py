"""Prepare text for language model training: filtering, deduplication, scoring and mixing.

Operators take a DataFrame of documents with a string ``text`` column. Those that compare documents
also require an integer ``doc_id``. Unless documented otherwise, an operator preserves its input
rows and columns, and its output columns overwrite any existing columns with the same names.
Nothing else in the library depends on this package.
"""
