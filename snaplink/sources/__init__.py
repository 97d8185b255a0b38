"""Readers and writers for snapshots, change feeds, settings and reports."""
