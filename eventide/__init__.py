"""eventide: keyed event analytics on Spark tables and streams.

Per-key running statistics that can be backfilled from history and continued
live, gap-based sessions, watermark and source-drift analysis, reproducible
seeded sources, and stream output that survives restarts. Every operator is a
``DataFrame -> DataFrame`` function built on Spark SQL and Structured Streaming.
"""

from eventide.session import build_session, configure, scratch_path

__all__ = ["build_session", "configure", "scratch_path"]
