"""Readers for tables, streams, directory trees, checkouts and config files."""
