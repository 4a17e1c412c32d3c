"""Readers, loaders, snapshot stores and sinks."""
