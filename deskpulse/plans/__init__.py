"""Runnable plans: each job reads the tables under a folder and runs one operator
with its default parameters; ``sql_api`` exposes the entity lookups to SQL."""
