"""Readers for post tables, landed status files and the message log."""
