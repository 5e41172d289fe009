"""Readers: landing tables, folders, ZIP archives, XML, dBASE, CSV and their schemas."""
