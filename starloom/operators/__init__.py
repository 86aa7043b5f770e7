"""Reusable DataFrame operators. They know nothing about the sales model."""
