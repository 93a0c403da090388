"""Reusable DataFrame transformations shared by the loads, checks, reports and streams."""
