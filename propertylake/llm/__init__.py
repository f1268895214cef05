"""Preparing text for language-model training: deduplication, mixing, filtering, scoring, redaction, sharding."""
