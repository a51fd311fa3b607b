"""Readers and writers: declared schemas, quarantine of bad input, atomic commits."""
