"""Readers and writers for tables, workbooks, databases, CSV, GeoJSON and release packages."""
