"""Declared source schemas, source reads and stored-table reads and writes."""
