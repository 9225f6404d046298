"""Operators that prepare a text corpus for training language models.

This package depends on the rest of the library, but the rest of the library never imports it.
"""
