"""Health monitoring for the data lake and the event inbox, based on the files or on daily file listings."""
