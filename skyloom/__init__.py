"""skyloom: ADS-B aircraft telemetry analytics on Spark.

Landed transponder messages are parsed, merged per aircraft in arrival order,
enriched from an aircraft registry that changes during the day, and turned
into five-second snapshots, a military feed, a sliding sixty-second picture
of the airspace and current-state tables. Every job is a DataFrame transform,
in batch over a landed table or as a Structured Streaming query.
"""

from skyloom.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
