"""Operators that prepare text corpora: deduplication, scoring, extraction, redaction, packing, search."""
