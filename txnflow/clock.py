"""Timestamp source for batches, watermarks and job events."""

from datetime import UTC, datetime


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)
