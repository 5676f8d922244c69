"""Readers and writers for tables, topics, directory trees, exports and incrementally loaded tables."""
