"""Readers for raw document trees, yearly archives, datasets and object-store listings."""
