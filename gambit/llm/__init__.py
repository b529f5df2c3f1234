"""Operators for preparing language-model training data: filtering,
de-duplication, mixing, tokenising and packing of a document table.

Nothing else in the library imports this subpackage.
"""
