"""A single-writer lease coordinated through lock files in a shared directory."""

import logging
import random
import threading
import time
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from txnflow.errors import LeaseError
from txnflow.sources import storage

log = logging.getLogger(__name__)

DEFAULT_TIMEOUT_SEC = 300.0
MAX_BACKOFF_SEC = 0.5


class Lease:
    """An exclusive write lease, held for the duration of a `with` block.

    Each writer creates its lock file before checking for others, so if two start concurrently, at
    least one detects the conflict and backs off. A heartbeat thread renews the lock file. If the
    process is killed, the lease expires after `timeout_sec`, measured by the storage system's
    clock. A writer that backs off retries for up to `patience_sec`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_sec: float = DEFAULT_TIMEOUT_SEC,
        patience_sec: float = 0,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._timeout_sec = timeout_sec
        self._patience_sec = patience_sec
        self._holder = uuid4().hex
        self._released = threading.Event()
        self._renewal = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> "Lease":
        deadline = time.monotonic() + self._patience_sec
        while True:
            self._claim = storage.ManagedDir(
                self._spark, f"{self._folder}/{self._holder}"
            )
            try:
                self.confirm()
            except BaseException as error:
                self._claim.remove()
                if not isinstance(error, LeaseError) or time.monotonic() >= deadline:
                    raise
                time.sleep(random.uniform(0, MAX_BACKOFF_SEC))
            else:
                self._renewal.start()
                return self

    def __exit__(self, *_) -> None:
        self._released.set()
        self._renewal.join()
        self._claim.remove()

    def confirm(self) -> None:
        """Renew the lease and raise `LeaseError` if another writer has an unexpired lock file.

        Another writer may have taken over the lease if this one stalled.
        """
        self._renew()
        heartbeats = dict(storage.list_matching(self._spark, f"{self._folder}/*/[!.]*"))
        now = heartbeats.pop(self._holder)
        if any(
            now - renewed_at < self._timeout_sec for renewed_at in heartbeats.values()
        ):
            raise LeaseError(f"another writer holds {self._folder}")

    def _renew(self) -> None:
        storage.touch(self._spark, f"{self._claim.location}/{self._holder}")

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._timeout_sec / 4):
            try:
                self._renew()
            except Py4JError:
                log.warning(
                    "could not renew the claim on %s", self._folder, exc_info=True
                )
