"""Readers for tables and text files, and storage for job results."""
