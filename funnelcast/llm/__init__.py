"""Operators that turn raw text, pages and embeddings into training data for language models.

Nothing else in the library depends on this package. See README.md in this directory for an overview.
"""
