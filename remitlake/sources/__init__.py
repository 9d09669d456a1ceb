"""Readers and writers for the files, tables and catalog of the lake."""
