"""Clustering and classification. The driver collects only parameters and bounded samples."""
