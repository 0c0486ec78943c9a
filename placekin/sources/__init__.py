"""Readers for the input tables, XML dumps, JSON lines and published exports."""
