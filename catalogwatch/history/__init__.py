"""Snapshot history management: publishing, validation, export and derived tables."""
