"""Structured Streaming jobs that keep tables up to date as timing data arrives.

Timing rows can be duplicated, out of order or weeks late, and late data must not be dropped, so no job uses a
watermark. Aggregations keep one state row per output row. Jobs that need individual past laps or results look them
up in a stored table, where old seasons add no cost, instead of keeping state that could never be evicted.
"""
