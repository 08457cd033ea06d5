"""Operators that turn a raw text corpus into training data for language models.

A documents DataFrame has the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and a null ``doc_id`` is a valid ID that sorts first;
- each input row produces one output row, including duplicates, and empty input gives empty output;
- extra columns are ignored regardless of their names, and filter functions pass them through;
- each text is processed whole, so task memory is proportional to the longest single text.
"""
