"""Readers for tables, the sales file and message logs."""
