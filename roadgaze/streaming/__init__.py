"""roadgaze.streaming."""
