"""Readers: stored chart documents, the formatted CSV area, and the price provider."""
