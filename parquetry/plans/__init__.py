"""Whole jobs: conversions, inspections, merges and the reports built on them."""
