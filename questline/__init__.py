"""questline: gameplay-telemetry analytics on Spark.

Turns a client event log into play sessions, ingests saved session files,
normalises session records into typed warehouse tables with an audited
all-or-nothing refresh, and produces per-session and lifetime reports.
Every transform is a DataFrame -> DataFrame function and stays lazy, except
the row-count check before a dimension is broadcast; writing and streaming
happen in ``questline.plans``, ``questline.streaming`` and the write jobs of
``questline.jobs``.
"""

from questline.config import TrackerConfig

__all__ = ["TrackerConfig"]
