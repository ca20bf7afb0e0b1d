"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and names its columns by
parameter.  Unless a docstring says otherwise: a null text counts as an empty
one, columns that an operator does not use are ignored, and rows equal in id
and text are one document and get the same result.
"""
