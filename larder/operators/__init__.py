"""Reusable DataFrame transformations that neither read sources nor write results."""
