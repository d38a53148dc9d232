"""End-to-end jobs that turn fetched pages into published snapshots, reports and alerts.

A job processes all pending runs of its runner as one batch and publishes them in a single load. Jobs are
idempotent: a rerun publishes only the runs that are still missing, so each run's output exists exactly once.
"""
