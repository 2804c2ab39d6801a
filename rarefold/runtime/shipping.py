"""Distribute this package to the executors for the few steps that run Python code on them."""

from __future__ import annotations

import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to all current and future executors with `addPyFile`.

    Skipped if the package was imported from an archive, since `--py-files` already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(), "built", f"rarefold-{uuid.uuid4().hex}.zip"
        )
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))
        _shipped_contexts.add(spark.sparkContext)
