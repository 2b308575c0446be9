"""Skew-resistant DataFrame operators that stay distributed when one user, source or value dominates the rows."""
