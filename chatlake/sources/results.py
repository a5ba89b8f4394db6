"""Job results stored as plain Parquet folders and fully overwritten on each run.

A rerun writes to a sibling staging folder and renames it into place, so a failed write leaves the
previous result intact. That result is kept as a backup named ``_<name>.replaced-<id>``, which
Parquet readers skip.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chatlake.errors import UnsafeOutputPathError
from chatlake.sources.files import Folder

log = logging.getLogger(__name__)

_MARKER_FILE = "_schema.txt"


def _require_replaceable(folder: Folder, df: DataFrame) -> None:
    if folder.overlaps_input_of(df):
        raise UnsafeOutputPathError(f"{folder.path} overlaps an input of the job")
    if not folder.exists(_MARKER_FILE) and folder.children():
        raise UnsafeOutputPathError(
            f"{folder.path} holds something other than an earlier result"
        )


def _write(df: DataFrame, folder: Folder, partition_by: Sequence[str]) -> None:
    df.write.partitionBy(*partition_by).parquet(folder.path)
    if partition_by and not folder.children():
        # An empty partitioned write creates no data files, so add one for readers to infer the schema from.
        df.limit(0).write.parquet(folder.path, mode="append")
    folder.publish(_MARKER_FILE, df.schema.toDDL().encode())


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path``, replacing any previous result, and return the data read back from it."""
    folder = Folder(df.sparkSession, path)
    _require_replaceable(folder, df)
    if folder.exists():
        run_id = uuid.uuid4().hex
        staging = folder.hidden_sibling(f"draft-{run_id}")
        backup = folder.hidden_sibling(f"replaced-{run_id}")
        _write(df, staging, partition_by)
        folder.rename_to(backup)
        staging.rename_to(folder)
        log.info("the earlier result is kept in %s", backup.path)
    else:
        _write(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
