"""Structured Streaming jobs over the telematics feed: clean ingest with a
quarantine, the latest position per device, idle-engine sessions, and alerts for
unplugged trackers."""

from depotlens.streaming.alerts import unplugged_alerts_stream

__all__ = [ "unplugged_alerts_stream"]
