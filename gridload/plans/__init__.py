"""Composed plans: export datasets and the three load pipelines."""
