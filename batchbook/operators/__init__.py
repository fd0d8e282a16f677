"""DataFrame transformations, both general-purpose and specific to journal and order imports."""
