"""Operators that turn raw pages, documents and conversations into training data.

Operators select their input columns by name (`doc_id`, `text`, ...) and ignore other columns
unless documented to pass them through. Ids are not treated as unique keys: duplicate or null ids
never cause rows to be merged or dropped.
"""
