"""Warehouse models: staging views, dimensions, facts and the marts built on them."""
