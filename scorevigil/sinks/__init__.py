"""Sinks for published reports and incrementally updated tables."""
