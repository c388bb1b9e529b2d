"""Joins, rankings and graph algorithms that stay parallel under key skew."""
