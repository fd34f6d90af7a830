"""Reporting jobs composed from the operators; each takes (spark, root, ...)."""
