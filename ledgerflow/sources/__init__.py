"""Readers and writers: topic tables, CSV lines, JSON payloads, topic folders."""
