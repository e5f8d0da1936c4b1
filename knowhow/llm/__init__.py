"""Operators that clean, score and arrange text corpora for training language models.

Every operator takes DataFrames and returns one. ``queries`` applies each to the
``documents`` table (doc_id, text, lang, source, n_chars) of a location.
"""
