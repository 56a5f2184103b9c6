"""Whole jobs and named queries assembled from the operators."""
