"""Watermarks stored in an append-only log."""

import logging
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import quote

from txnflow.clock import utc_now
from txnflow.errors import WatermarkNotSavedError
from txnflow.functions.cursors import (
    Cursor,
    format_cursor,
    get_watermark_type,
    parse_cursor,
)
from txnflow.functions.expressions import aliased_columns, text
from txnflow.sources.lease import DEFAULT_TIMEOUT_SEC, Lease
from txnflow.sources.literal import create_literal_df
from txnflow.sources.table import Table

log = logging.getLogger(__name__)

MAX_SAVE_ATTEMPTS = 3


@dataclass(frozen=True)
class MarkStore:
    """The watermark log table and the shared lease directory that serializes updates to it."""

    log: Table
    lease_folder: str
    lease_timeout_sec: float = DEFAULT_TIMEOUT_SEC

    def hold(self, name: str, source: Table, column: str) -> "HeldMark":
        """Return a context manager that locks the named watermark on a column of `source`."""
        return HeldMark(self, name, source, column)


class HeldMark:
    """A watermark that is locked against other writers for the duration of a `with` block.

    `value` comes from the latest record rather than the maximum, so a watermark can be rewound. It
    is None if there is no record or the latest cannot be parsed. The watermark type is derived
    from the column's data type.
    """

    def __init__(self, store: MarkStore, name: str, source: Table, column: str) -> None:
        self._store = store
        self._log = store.log
        self._name = name
        self._entity = source.name
        self._column = column
        self._type = get_watermark_type(source.schema[column].dataType)
        lease_dir = f"{store.lease_folder}/mark-{quote(name, safe='')}"
        self._lease = Lease(store.log.spark, lease_dir, store.lease_timeout_sec)
        self._last_id = 0
        self._last_time = None
        self.value: Cursor | None = None

    def __enter__(self) -> "HeldMark":
        self._lease.__enter__()
        try:
            self._read_newest()
        except BaseException:
            self._lease.__exit__()
            raise
        return self

    def __exit__(self, *_) -> None:
        self._lease.__exit__()

    def save(self, value: Cursor | None, description: str = "") -> None:
        """Append a record that sets the watermark to `value`, even if the local clock is behind.

        A failed append is retried unless the log shows that it was committed. Only
        `WatermarkNotSavedError` guarantees that the watermark is unchanged.
        """
        saved_at = utc_now()
        if self._last_time is not None:
            saved_at = max(saved_at, self._last_time + timedelta(microseconds=1))
        record = {
            "name": self._name,
            "entity": self._entity,
            "expression": self._column,
            "type": self._type,
            "value": None if value is None else format_cursor(value),
            "description": description,
            "modified_time": saved_at,
        }
        # All watermarks share one ID sequence, so serialize their writers with a log-wide lease.
        spark = self._log.spark
        timeout = self._store.lease_timeout_sec
        with Lease(
            spark, f"{self._store.lease_folder}/log", timeout, patience_sec=2 * timeout
        ):
            self._read_newest()
            record["mark_id"] = self._last_id + 1
            self._append(record)
        self.value, self._last_time = value, saved_at

    def _append(self, record: dict) -> None:
        for attempt in range(1, MAX_SAVE_ATTEMPTS + 1):
            self._lease.confirm()
            try:
                self._log.append(
                    create_literal_df(self._log.spark, self._log.schema, [record])
                )
                return
            except Exception as error:
                log.warning(
                    "attempt %d to save the mark %s failed: %s",
                    attempt,
                    self._name,
                    error,
                )
                self._read_newest()
                if self._last_time == record["modified_time"]:
                    return
                if attempt == MAX_SAVE_ATTEMPTS:
                    raise WatermarkNotSavedError(
                        f"could not save {self._name}: {error}"
                    ) from error

    def _read_newest(self) -> None:
        if not self._log.exists():
            return
        name_filter = f"name = {text(self._name)}"
        aggregates = aliased_columns(
            last_id="coalesce(max(mark_id), 0)",
            newest=f"max(struct(modified_time, mark_id, value)) FILTER (WHERE {name_filter})",
        )
        self._last_id, latest_record = self._log.read().agg(*aggregates).collect()[0]
        if latest_record is not None:
            self._last_time = latest_record.modified_time
            self.value = parse_cursor(latest_record.value, self._type)
