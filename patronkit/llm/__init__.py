"""Text corpus preprocessing for language-model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless noted
otherwise, null text is treated as empty, ids may be null or duplicated, each input row produces one
output row, and other columns are neither read nor modified, regardless of their names.
"""
