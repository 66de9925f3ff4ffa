"""Streaming maintenance of pair counts and collocations."""
