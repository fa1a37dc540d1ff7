"""Readers and writers: declared-schema tables, CSV, text and resumable stages."""
