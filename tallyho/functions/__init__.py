"""Reusable Column expressions and distributed helpers."""
