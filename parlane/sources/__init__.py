"""Readers for stored tables, landing folders, vendor text files and JSON messages."""
