"""Reusable column expressions that give each business term a single definition."""
