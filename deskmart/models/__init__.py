"""Staging models and marts, implemented as DataFrame transformations."""
