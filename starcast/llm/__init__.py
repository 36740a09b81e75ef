"""Text corpus preparation for language-model training: filtering, deduplication, privacy, packing and sharding.

Documents are rows with a bigint ``doc_id`` and a string ``text``. No other part of starcast depends on this package.
"""
