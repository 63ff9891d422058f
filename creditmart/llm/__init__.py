"""Operators that turn a raw text corpus into training data for a language model.

Input documents need an integer ``doc_id`` column and a ``text`` column. Other columns are ignored
unless documented otherwise. Nothing else in the library depends on this package.
"""
