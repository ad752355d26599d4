"""Readers of the raw tables and writers of cleaned tables and reports."""
