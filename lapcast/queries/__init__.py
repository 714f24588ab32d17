"""Predefined queries over a folder of landed tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that run a job write to a new lake in the shared folder and return the output read back from it.
"""
