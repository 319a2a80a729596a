"""Preparation of text corpora for language models: search, deduplication,
filtering, redaction, chat formatting and tokenising, each as a Spark operator."""
