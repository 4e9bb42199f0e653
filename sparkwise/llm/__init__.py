"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages.  Nothing
else in the library imports this subpackage.
"""
