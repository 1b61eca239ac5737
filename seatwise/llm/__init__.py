"""Operators for preparing text corpora: scanning, encoding, filtering,
deduplicating, packing, archiving and vector search, each a Spark job."""
