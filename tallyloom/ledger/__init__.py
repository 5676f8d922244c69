"""Backfill missing balance units on accounting postings from unit properties, and build the related reports."""
