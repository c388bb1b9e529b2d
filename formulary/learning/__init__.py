"""Models trained on the ingredient lists."""
