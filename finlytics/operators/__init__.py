"""Reusable DataFrame operators; they know no business names."""
