"""Prepare text corpora for language model training: deduplication, scoring, search, tokenisation, archives and mixing.

Unless a function says otherwise, documents are rows with an integer ``doc_id`` and a ``text``, and a word is a run of
characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
