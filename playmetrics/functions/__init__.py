"""Shared column expressions for measures, play attributes and CSV text."""
