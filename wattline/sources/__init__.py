"""Readers and writers for exports, topics, stores, databases and result tables."""
