"""Readers for the topic, the master table, reports, posts and channel feeds."""
