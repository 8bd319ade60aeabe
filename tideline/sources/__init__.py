"""Readers for the tables, files, folders and topics readings arrive in."""
