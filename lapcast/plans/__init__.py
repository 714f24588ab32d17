"""Pipeline jobs that read stored tables, apply operators and models, and write the results to the lake."""
