"""Readers and writers: raw feeds, landed files, archives and the table store."""
