"""Stateless DataFrame transformations that do not access the output directory."""
