"""Reports on the lake layers, implemented as DataFrame transformations."""
