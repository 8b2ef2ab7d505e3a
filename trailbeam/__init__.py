"""trailbeam: a Spark-native compliance event audit trail.

Platforms publish events; trailbeam ingests them from a topic into an append-only audit log, answers audit
questions over that log, keeps workspace configuration tables under their keys and defaults, and matches events
to workspaces, subscriptions and automation rules to decide which actions to run.

Every operator is a DataFrame-to-DataFrame function, so the same code serves batch jobs and streaming
micro-batches. Sub-packages:

- ``sources``: declared table schemas, table readers, the event topic and the relational export.
- ``functions``: column expressions for JSON payloads, UTC time buckets, UUIDs and text terms.
- ``operators``: the audit, workspace, matching, ingest, configuration, workflow, graph, search and learning jobs.
- ``streaming``: Structured Streaming jobs (ingest, monitor, running counts, alerts).
- ``plans``: ready-made jobs over a folder of tables, with the fixed parameters they are run with.
"""

from trailbeam.session import build_session, ensure_settings, shared_dir

__all__ = ["build_session", "ensure_settings", "shared_dir"]
