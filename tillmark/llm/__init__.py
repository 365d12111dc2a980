"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization."""
