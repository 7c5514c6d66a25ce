"""Catalog analyses and the building blocks they share."""
