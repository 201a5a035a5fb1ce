"""Readers and writers for landed tables and published outputs."""
