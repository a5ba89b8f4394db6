"""Distribute this library to executors that do not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from chatlake.sources.files import Folder
from chatlake.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "chatlake-sources.zip"
_SHIP_LOCK = threading.Lock()


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. This is a no-op if it was loaded through ``--py-files``."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            folder = Folder(spark, new_scratch_path(spark, "library"))
            folder.publish(_ARCHIVE_NAME, _zip_sources())
            sc.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")
