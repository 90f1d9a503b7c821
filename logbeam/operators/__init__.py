"""Reusable DataFrame operators: dedup, spines, top-k, components, sessions, edits."""
