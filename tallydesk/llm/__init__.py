"""Training-data operators over document tables: archives, deduplication, filtering, scoring and packing."""
