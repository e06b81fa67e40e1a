"""Election logic, implemented as DataFrame transformations."""
