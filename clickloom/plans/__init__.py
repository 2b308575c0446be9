"""Definitions of the three staging tables, and the logic to build and refresh them."""
