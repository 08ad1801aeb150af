"""Training-data operators: deduplication, extraction, tokenising, scanning and filtering of text corpora."""
