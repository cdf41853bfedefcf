"""Operators that prepare text for training language models.

Every operator takes a table of texts and returns one row per input row (or per packed row):
the caller's own columns in a struct ``doc``, so that no name can clash, and the operator's
results beside it.  ``jobs`` holds the ready-made jobs over a tables folder.
"""
