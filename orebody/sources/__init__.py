"""Sources and sinks: delimited text, SGML wire files, CSV and text writers."""

__all__ = [
]
