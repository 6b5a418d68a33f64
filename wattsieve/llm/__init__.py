"""Operators that turn raw text into training data for language models.

They score, filter, deduplicate, redact, format and mix documents. Nothing else in the library
depends on this subpackage.
"""
