"""Readers for tables, text files and message topics, plus helpers to replay tables as streams."""
