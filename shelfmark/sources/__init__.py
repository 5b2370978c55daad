"""Readers and writers for input tables, hand-off files, exports and job outputs."""
