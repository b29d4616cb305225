"""Whole jobs: each reads the raw tables from a source folder and returns its result."""
