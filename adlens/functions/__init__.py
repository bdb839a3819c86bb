"""Column expressions and rule tables of the ad-load reports."""

from . import columns, rules

__all__ = ["columns", "rules"]
