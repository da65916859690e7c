"""The store's business rules, implemented as DataFrame transformations."""
