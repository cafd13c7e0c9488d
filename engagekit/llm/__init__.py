"""Operators that prepare text for language-model training, on Spark tables.

Tables of documents have the columns ``doc_id`` (a whole number) and ``text``;
further columns are carried along or ignored, as each operator says.
"""
