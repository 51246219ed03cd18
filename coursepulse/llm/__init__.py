"""Operators that prepare large text collections for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a folder with production parameters.
"""
