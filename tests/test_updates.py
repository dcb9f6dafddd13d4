"""Test that streams and merges match a full batch run, regardless of arrival order or failures."""

import threading

import pyarrow.parquet as pq
import pytest

from halfstar.plans import streams, streams_sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs
from halfstar.sources.tables import VersionLog
from halfstar.streaming import feed
from tests.datasets import make_edge_case_tables
from tests.support import make_arrow_table, assert_matches_sql

TABLES = make_edge_case_tables()
NUM_BATCHES = 3


def write_batch(data_dir, batch_index):
    """Write one batch of events and requests. Duplicates of an event land in different batches."""
    for table_name in ("rating_feed", "score_requests"):
        (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        staging_path = data_dir / "draft"
        pq.write_table(
            make_arrow_table(table_name, TABLES[table_name][batch_index::NUM_BATCHES]),
            staging_path,
        )
        staging_path.rename(
            data_dir / f"{table_name}.parquet" / f"{batch_index}.parquet"
        )


@pytest.fixture(scope="module")
def planned_stops():
    """Yield a dict for injecting a failure "before" or "after" an output directory's next commit."""
    pending_failures = {}
    lock = threading.Lock()
    original_commit = VersionLog.add

    def commit_or_fail(version_log, description):
        with lock:
            triggered = [
                pending_failures.pop(path)
                for path in list(pending_failures)
                if version_log.path.startswith(path)
            ]
        if triggered != ["before"]:
            original_commit(version_log, description)
        if triggered:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionLog, "add", commit_or_fail)
        yield pending_failures


def test_running_stream_processes_new_batches(spark, tmp_path):
    write_batch(tmp_path, 0)
    events_df = Dataset(spark, str(tmp_path)).stream("rating_feed")
    job = feed.latest_ratings(events_df, Outputs(spark, str(tmp_path / "out")))
    query = job.start()
    try:
        for batch_index in range(1, NUM_BATCHES):
            query.processAllAvailable()
            write_batch(tmp_path, batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.catch_up(), streams_sql.STREAM_LATEST_RATINGS, str(tmp_path))
    assert query.lastProgress["batchId"] >= 1


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "rating_feed.parquet").mkdir()
    assert streams.stream_latest_ratings(spark, str(tmp_path)).isEmpty()
