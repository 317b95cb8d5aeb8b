"""Pre-migration data quality checks for data loss, distorted values and unreachable profiles."""
