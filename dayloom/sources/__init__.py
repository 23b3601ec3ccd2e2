"""Readers for source data: tables, XML and HTML exports, spreadsheets and service responses."""
