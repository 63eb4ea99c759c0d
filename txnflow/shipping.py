"""Distribute this package to the executors for jobs that run Python code in their tasks."""

import io
import threading
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from txnflow.sources import storage
from txnflow.sources.scratch import ScratchDir

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, once per application."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, files(__package__), __package__)
        zip_path = ScratchDir(spark).path(f"{__package__}-modules.zip")
        storage.write_bytes(spark, zip_path, buffer.getvalue())
        context.addPyFile(storage.qualify_path(spark, zip_path))
        _shipped_app_ids.add(context.applicationId)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
