"""Readers and writers for the migration's inputs and outputs."""
