"""Readers and writers for input tables, workbooks, drop folders and stored datasets."""
