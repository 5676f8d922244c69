"""Execution planning utilities: size estimation, parallelism and lineage truncation."""
