"""Operators that turn a crawl into training data: archives, deduplication, filtering, packing and sharding."""
