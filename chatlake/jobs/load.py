"""Bulk loading of raw broker records."""

from pyspark.sql import DataFrame

from chatlake.errors import VerificationError
from chatlake.jobs.timing import timed
from chatlake.operators import feed
from chatlake.operators.migration import newest_versions
from chatlake.sources.results import save
from chatlake.sources.schemas import MESSAGE_KEY
from chatlake.sources.scratch import materialize
from chatlake.sources.tables import Table


def _validate_and_quarantine(records: DataFrame, rejected: Table) -> DataFrame:
    """Deduplicate and validate records, materialize the result and quarantine invalid records."""
    with timed("validating records"):
        validation_results = materialize(feed.validate_records(records.distinct()))
        rejected.append_missing(feed.get_rejected_records(validation_results))
    return validation_results


def validate(records: DataFrame, valid_path: str, rejected: Table) -> DataFrame:
    """Save valid records as a write log, quarantine the rest and return both with their validation results."""
    validation_results = _validate_and_quarantine(records, rejected)
    save(feed.get_valid_writes(validation_results), valid_path)
    return validation_results


def load(records: DataFrame, table: Table, rejected: Table) -> None:
    """Load valid records into a room-keyed table, keeping the last received version of each message.

    The row count of the staged files is verified before they are committed.
    """
    writes = feed.get_valid_writes(_validate_and_quarantine(records, rejected))
    versions = table.read().unionByName(writes, allowMissingColumns=True)
    with timed(f"loading {table.path}"):
        staged_paths = table.stage(newest_versions(versions, MESSAGE_KEY))
        expected_count = versions.select(*MESSAGE_KEY).distinct().count()
        staged_count = table.read_paths(staged_paths).count()
        if staged_count != expected_count:
            raise VerificationError(
                f"stored {staged_count} rows for {expected_count} valid keys"
            )
        table.publish(staged_paths, table.paths)
