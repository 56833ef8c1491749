"""Model steps implemented as DataFrame transformations."""
