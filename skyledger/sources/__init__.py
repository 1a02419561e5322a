"""Readers and writers for input tables and source files."""
