"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Each operator reads only its
documented columns. Operators that return documents pass other columns through, renaming any that
conflict with an added column to `input_<name>`. See README.md in this directory for an overview.
"""
