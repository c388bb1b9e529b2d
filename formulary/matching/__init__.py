"""Similarity search over sparse unit vectors without a full cross join."""
