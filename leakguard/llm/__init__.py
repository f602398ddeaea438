"""Text and embedding operators that prepare training data for language models."""
