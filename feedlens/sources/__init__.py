"""Sources and sinks: declared-schema table reads, stream replays, snapshot writers."""

from feedlens.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]
