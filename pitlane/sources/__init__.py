"""Readers and writers: raw feed tables, weather payloads, typed entries, pace files."""
