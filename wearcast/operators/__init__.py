"""Reusable DataFrame transformations. None collects an entire engine, site or other group into a single task."""
