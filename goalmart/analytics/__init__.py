"""Read-only analyses of results, targets and events."""
