"""Utilities that keep joins, rankings and iterative algorithms distributed under heavy key skew."""
