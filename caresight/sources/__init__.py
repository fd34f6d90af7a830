"""Readers for source tables and files, and writers for warehouse targets."""
