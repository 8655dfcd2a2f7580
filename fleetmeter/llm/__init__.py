"""Text-corpus preparation for model training: filtering, deduplication, mixing and packing."""
