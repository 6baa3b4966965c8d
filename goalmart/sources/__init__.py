"""Readers and writers for the data lake, CSV sources and small-file inboxes."""
