"""roadgaze.operators."""
