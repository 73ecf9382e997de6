"""Continuously maintained KPI series (Structured Streaming)."""
