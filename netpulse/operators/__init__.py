"""DataFrame -> DataFrame transforms over events, metrics and stored tables."""
