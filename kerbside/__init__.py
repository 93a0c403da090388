"""Spark jobs that load, validate and analyse the extracts of an outreach health service."""
