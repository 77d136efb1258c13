"""Readers for the input tables, the publisher's listing, grid files and bulk-load text."""
