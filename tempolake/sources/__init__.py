"""Readers and writers for input tables, ZIP archives, station files and the data lake layers."""
