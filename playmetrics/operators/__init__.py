"""Analytical DataFrame transformations. These operators do not publish tables."""
