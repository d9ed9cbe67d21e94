"""Structured Streaming jobs: cleaning, dimension growth, fact merging and running counts as data arrives."""
