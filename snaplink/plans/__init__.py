"""Composed jobs: the walk audit and its variants, and the per-table reports."""
