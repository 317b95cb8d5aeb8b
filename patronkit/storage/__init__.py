"""Storage for job outputs, as plain files on any file system that Spark can access."""
