"""Structured Streaming jobs that ingest event files, clean the events and maintain downstream tables.

Each `start_*` function returns running queries. Given a trigger interval `every`, such as `"3 seconds"`,
they run until stopped; with `every=None` they process the available data and terminate. Checkpoints
are stored in the lake, so a restart neither loses nor duplicates data.
"""
