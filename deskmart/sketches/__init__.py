"""Approximate metrics from fixed-size, mergeable sketches, where exact results would need a large shuffle."""
