"""Reports built on the warehouse layers, implemented as DataFrame transformations."""
