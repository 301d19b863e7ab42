"""Warehouse builders, reports and the job functions that run them."""
