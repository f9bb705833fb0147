"""Preparation of large text corpora for language-model training.

Each module holds one operator over a DataFrame; ``jobs`` applies them to the tables of a folder.
Nothing outside this subpackage imports it.
"""
