"""Reusable Column expressions and distributed ordered statistics."""
