"""DataFrame transformations for each step of the financial close."""
