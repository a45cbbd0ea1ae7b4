"""Test that each stream matches its batch result after every run, including micro-batch replay after a crash."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from langcensus.plans.enrichment_sql import FOLD_BINDINGS
from langcensus.plans.speakers_sql import AGGREGATE_SPEAKERS
from langcensus.sources.tables import read_table
from langcensus.sources.warehouse import Warehouse
from langcensus.streaming import (
    attributes,
    crawls,
    files,
    monitor,
    records,
    results_sql,
)
from langcensus.streaming.feeds import read_feed
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    rows,
    read_records,
    write_tables,
)

STREAMS = {
    "crawls": (
        "group_pages",
        crawls.watch_crawls,
        crawls.completed_crawls,
        results_sql.COMPLETED_CRAWLS,
    ),
    "landing": (
        "people_groups",
        records.land_records,
        records.landed_records,
        results_sql.DISTINCT_RECORDS,
    ),
    "speakers": (
        "people_groups",
        records.track_speakers,
        records.live_speakers,
        AGGREGATE_SPEAKERS,
    ),
    "intake": (
        "people_groups",
        records.track_intake,
        records.daily_intake,
        results_sql.DAILY_INTAKE,
    ),
    "attributes": (
        "lookup_bindings",
        attributes.track_attributes,
        attributes.live_attributes,
        FOLD_BINDINGS,
    ),
    "monitor": (
        "language_revisions",
        monitor.track_preservation,
        monitor.live_monitor,
        results_sql.REVISED_MONITOR,
    ),
}
STREAMS_REQUIRING_CATALOGUE = (
    records.track_speakers,
    records.track_intake,
    monitor.track_preservation,
)


def write_feed_file(feed_dir, table, batch_records):
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, batch_records),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )


def delete_last_checkpoint_commit(warehouse):
    """Simulate a crash after the stream writes its tables but before it commits the checkpoint."""
    (commits_dir,) = Path(warehouse.root.removeprefix("file:")).glob(
        "_streams/*/commits"
    )
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_batch_before_and_after_crash_recovery(
    spark, awkward_dir, warehouse, tmp_path, stream
):
    table, start_stream, read_result, sql = STREAMS[stream]
    all_records = read_records(awkward_dir, table)
    feed_dir = tmp_path / "feed"
    catalogue_args = (
        [read_table(spark, awkward_dir, "languages")]
        if start_stream in STREAMS_REQUIRING_CATALOGUE
        else []
    )

    def run_stream():
        reopened = Warehouse(spark, warehouse.root)
        start_stream(
            read_feed(spark, str(feed_dir), table, 1), *catalogue_args, reopened
        ).awaitTermination()
        return read_result(reopened)

    write_feed_file(feed_dir, table, all_records[0::3])
    first_batch_dir = write_tables(
        tmp_path / "so far",
        languages=read_records(awkward_dir, "languages"),
        **{table: all_records[0::3]},
    )
    assert_matches_sql(run_stream(), first_batch_dir, sql)

    delete_last_checkpoint_commit(warehouse)
    for batch_records in (all_records[1::3], [], all_records[2::3]):
        write_feed_file(feed_dir, table, batch_records)
    assert_matches_sql(run_stream(), awkward_dir, sql)


def test_incoming_files_are_extracted_or_quarantined_exactly_once(
    spark, awkward_dir, warehouse, tmp_path
):
    all_records = read_records(awkward_dir, "tree_files")
    feed_dir = tmp_path / "feed"
    for batch_index in range(3):
        write_feed_file(feed_dir, "tree_files", all_records[batch_index::3])
        files.extract_arriving_files(
            read_feed(spark, str(feed_dir), "tree_files"), warehouse
        ).awaitTermination()
        delete_last_checkpoint_commit(warehouse)

    extracted = brute_force.extracted(all_records)
    assert_rows_equal(
        files.read_extracted_rows(warehouse),
        (
            [path, *(value for column, value in entry.items() if column != "level")]
            for path, entry in extracted.items()
        ),
    )
    outcomes = {
        path: brute_force.classify_document(document)
        for path, document in brute_force.documents(all_records).items()
    }
    invalid_paths = [
        path
        for path, outcome in outcomes.items()
        if outcome in ("malformed", "unreadable")
    ]
    assert sorted(
        path for path, _ in rows(files.read_quarantined_files(warehouse))
    ) == sorted(invalid_paths)


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    write_feed_file(
        feed_dir,
        "lookup_bindings",
        [{"batch_id": 2, "pos": 0, "iso": "aaa", "wd_label": "New"}],
    )
    query = attributes.track_attributes(
        read_feed(spark, str(feed_dir), "lookup_bindings"),
        warehouse,
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        late_record = {
            "batch_id": 1,
            "pos": 0,
            "iso": "aaa",
            "wd": "Q1",
            "wd_label": "Old",
        }
        write_feed_file(tmp_path / "late", "lookup_bindings", [late_record])
        (feed_dir / "late.parquet").hardlink_to(tmp_path / "late" / "0.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(attributes.live_attributes(warehouse)) == [
        ("aaa", "Q1", "New", "", "", "")
    ]
