"""Readers and writers: CSV exports, the JSON archive, topic messages, feature folders
and the alert store."""
