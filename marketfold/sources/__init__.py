"""Readers of landed data and CSV staging I/O."""

from marketfold.sources.landing import read_landed, read_landed_stream

__all__ = ["read_landed", "read_landed_stream"]
