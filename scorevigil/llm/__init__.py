"""Preparation of training data for language models: filtering, deduplication, search, packing and archives.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

- A document is identified by its id and text. Rows that match on both count as one document, and each gets its result.
- "Earlier" means a smaller id. Null ids sort last, and ties are broken by a hash of the text.
- Null text is treated as an empty string. Texts are always read in full.
- Extra columns never affect processing, regardless of their names. Empty input produces empty output.
"""
