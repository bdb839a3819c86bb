"""Structured Streaming jobs: enrichment, dashboard upkeep and feed de-duplication."""
