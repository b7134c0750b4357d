"""Readers and writers for feeds, landing files, stored tables and JSON documents."""
