"""Readers and writers for landed tables, the lake, text exports, JSON records and legacy directory layouts."""
