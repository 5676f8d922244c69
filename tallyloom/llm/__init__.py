"""Prepare a text corpus for training: filtering, deduplication, mixing, packing and sharding.

Most operators scan their input more than once, so it should be a materialized table.
"""
