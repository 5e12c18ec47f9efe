"""Reusable DataFrame transformations that return exact results under heavy key skew."""
