"""Readers and writers for table directories, databases, JSON documents and raw change messages."""
