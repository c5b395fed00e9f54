"""Readers for landed files and raw layouts."""
