"""Preparing text corpora for language-model training: cleaning, scanning, de-duplication, packing.

Every operator takes a DataFrame of documents (an id column and a text column; other
columns are ignored whatever their names) and returns a new DataFrame. A ``doc_id``
identifies a document; a null text counts as an empty one unless an operator says
otherwise. ``jobs`` applies the operators to a ``documents`` table.
"""
