"""Test data builders and result comparison helpers. All generated data is synthetic."""
