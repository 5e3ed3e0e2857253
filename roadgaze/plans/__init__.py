"""roadgaze.plans."""
