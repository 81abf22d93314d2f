"""Operators that prepare text corpora for language-model training.

Each module holds one operator. They take DataFrames with the columns of `documents`
(doc_id, text, lang, source, n_chars), `conversations` or `embeddings`, ignore further columns,
and never change the session.
"""
