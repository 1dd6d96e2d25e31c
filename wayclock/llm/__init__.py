"""Text corpus preprocessing for language model training.

Unless documented otherwise, the operators take a DataFrame of documents with an integer ``doc_id`` column
and a ``text`` column. Nothing else in the library depends on this subpackage.
"""
