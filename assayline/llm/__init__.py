"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and archives.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Per-document operators add
their result columns to the input, overwriting columns with the same names. Other operators return only their own
columns and ignore the rest. Null text is always treated as an empty string.
"""
