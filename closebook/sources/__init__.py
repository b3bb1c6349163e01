"""Input readers and output storage for the financial close."""
