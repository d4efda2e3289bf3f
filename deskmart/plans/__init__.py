"""Pipelines that build and update the warehouse."""
