"""Operators that prepare a text corpus for language model training. The `jobs` module runs them on tables.

Documents are rows with `doc_id` and `text`. Operators named `with_...` add columns to each row, overwriting
input columns of the same name. Other operators read only the columns they specify and ignore the rest.
"""
