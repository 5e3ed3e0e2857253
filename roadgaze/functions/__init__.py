"""roadgaze.functions."""
