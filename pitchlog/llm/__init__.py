"""Training-data preparation for language models: filtering, deduplication, mixing, packing and token output."""
