"""Errors that callers are expected to handle."""


class Refused(ValueError):
    """Raised when a job rejects an invalid or unsupported request before writing any output."""
