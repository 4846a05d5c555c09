"""Readers and writers for tables, headerless CSV, cluster text files, saved models and versioned directories."""
