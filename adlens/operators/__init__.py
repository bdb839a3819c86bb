"""Relational steps shared by the jobs: filters, lookups, tier joins and rollups."""
