"""roadgaze.sources."""
