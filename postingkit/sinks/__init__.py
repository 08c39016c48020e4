"""Table writers under a shared work folder: run-scoped tables, quarantine, versioned upserts."""
