"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` reads the
tables of a folder and applies the operators to them.
"""
