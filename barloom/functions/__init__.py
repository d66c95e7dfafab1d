"""Reusable column expressions for the operators."""
