"""Readers and writers for table folders, the warehouse, feed files and export files."""
