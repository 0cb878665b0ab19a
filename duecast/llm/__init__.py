"""Text corpus preparation for language-model training: scanning, filtering, deduplication, mixing and sharding.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``; conversation and embedding
operators document their own input columns. Other columns never affect scoring or grouping. Columns added by an
operator overwrite any input columns of the same name.
"""
