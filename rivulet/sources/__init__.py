"""Readers for the raw inputs: landed topics, change feeds, socket lines and text files."""
