"""Preparation of text corpora for language-model training.

One module per operator.  Each operator takes DataFrames and returns
DataFrames; ``*_query``-style functions at the end of a module apply it to the
tables of one folder.  Nothing else in the library imports this package.
"""
