"""Text-corpus operators: the steps that turn raw documents into training sequences.

Each module holds one operator on a documents table (``doc_id``, ``text`` and any other
columns); ``queries`` holds the thin jobs of (spark, data_dir) over whole tables.
"""
