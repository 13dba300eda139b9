"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with `doc_id` and `text` columns; some also read `lang` or
`source`. Nothing else in Forecourt depends on this package.
"""
