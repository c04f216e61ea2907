"""Readers and writers for input tables, pages, workbooks, CSV, and atomically replaced outputs."""
