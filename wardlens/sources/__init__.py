"""Readers and writers for delivered files, stored tables, extracts and the alert outbox."""
