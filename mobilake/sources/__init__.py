"""Readers and writers at the edges: landed files, weather API responses, monthly CSV landing."""
