"""Readers for the raw exports and the two kinds of manually maintained CSV files."""
