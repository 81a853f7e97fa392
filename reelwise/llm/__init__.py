"""Operators that prepare a text corpus for training language models.

They build on the library's shared helpers. Nothing else in the library depends on them.
"""
