"""Operators that turn crawled documents into training data for language models.

Unless documented otherwise, each operator expects an integer ``doc_id`` and a string ``text``. A
*word* is a run of characters other than ASCII whitespace, and null text is treated as empty.
"""
