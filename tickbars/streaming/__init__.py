"""Structured Streaming versions of the live job."""
