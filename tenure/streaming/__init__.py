"""Streaming maintenance of per-restaurant activity features from table-session deliveries."""
