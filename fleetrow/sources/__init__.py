"""Readers and writers: declared table schemas, snapshots, HTML file trees."""
