"""Incremental jobs that keep result tables fresh as rows stream in.

Each job reads a table as a file stream with its declared schema, keeps its
progress in a checkpoint folder and writes to a result table that a restart
neither loses nor repeats.
"""
