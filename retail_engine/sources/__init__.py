"""Readers and writers at the edges: raw tables, lookups, feed pages, published marts."""
