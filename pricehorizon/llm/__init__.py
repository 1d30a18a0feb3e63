"""Corpus preparation for LLM training: language ID, deduplication, selection, mixing, tokenization and embeddings.

Text operators take a DataFrame of documents with an integer id column and a text column. An id identifies one
document, so rows that share an id should be duplicates; operators that remove spans from texts raise an
error if they are not. Additional columns may have any name; an output column replaces an input column of
the same name.
"""
