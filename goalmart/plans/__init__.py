"""Batch jobs that build and maintain the lake: the Bronze, Silver and Gold layers and their revisions."""
