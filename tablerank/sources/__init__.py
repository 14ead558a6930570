"""Readers and writers: project tables, stored pages, export files and sinks."""
