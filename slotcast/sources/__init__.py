"""Readers and writers for input tables, the landing area, stored tables and the snapshot."""
