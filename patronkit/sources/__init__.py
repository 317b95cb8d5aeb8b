"""Reading, validating, snapshotting and exporting the shop tables."""
