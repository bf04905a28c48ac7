"""Preparing text for language-model training: filtering, deduplication, scans and tokenising."""
