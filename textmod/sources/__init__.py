"""Loaders, file readers and sinks."""
