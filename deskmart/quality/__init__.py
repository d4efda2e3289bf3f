"""Data tests and audits of the sources and the models."""
