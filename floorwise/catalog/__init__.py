"""Catalog of models, versions and calculations, and the rules that select them for reports."""
