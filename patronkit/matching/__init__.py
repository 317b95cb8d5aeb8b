"""Entity resolution: identify profiles that belong to the same person."""
