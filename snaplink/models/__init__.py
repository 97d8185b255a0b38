"""Learned models for linkage, trained and applied with Spark ML."""
