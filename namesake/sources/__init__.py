"""Readers for landed files, and the table stores that jobs read from and write to."""
