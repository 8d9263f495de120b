"""Readers and writers: raw envelope tables, landing files, lookup codes."""
