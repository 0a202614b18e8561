"""Pipelines that bind the generic operators to the order, lead and rate data."""
