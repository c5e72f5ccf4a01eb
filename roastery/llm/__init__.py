"""Operators for preparing language-model training data: text extraction, archives, filters, deduplication, mixing and tokens."""
