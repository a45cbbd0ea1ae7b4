import random

from langcensus.plans import history
from langcensus.plans.revisions import RevisedCatalogue, split_into_loads
from langcensus.plans.revisions_sql import MERGE_REVISIONS
from langcensus.sources.tables import read_table
from tests.support import assert_matches_sql, at, make_dataframe, rows, read_records


def make_revision(revision_id, revision_date, status=None, deleted=False):
    return {
        "revision_id": revision_id,
        "revised_at": at(revision_date),
        "glottocode": "a",
        "status": status,
        "deleted": deleted,
    }


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, awkward_dir, warehouse, at_any_size
):
    revisions = read_records(awkward_dir, "language_revisions")
    random.Random(4).shuffle(revisions)
    table = RevisedCatalogue(warehouse)
    table.start_from(read_table(spark, awkward_dir, "languages"))
    for batch_index in (0, 1, 2, 1, 2, 0, 3, 1):
        table.merge(
            make_dataframe(spark, "language_revisions", revisions[batch_index::4])
        )
    assert warehouse.row_count(table.base) > len(read_records(awkward_dir, "languages"))
    assert_matches_sql(table.entries(), awkward_dir, MERGE_REVISIONS)


def test_late_arriving_stale_revision_does_not_restore_deleted_entry(spark, warehouse):
    table = RevisedCatalogue(warehouse)
    table.start_from(make_dataframe(spark, "languages", []))
    for revision in (
        make_revision(1, "2024-06-01", deleted=True),
        make_revision(2, "2024-05-01"),
    ):
        table.merge(make_dataframe(spark, "language_revisions", [revision]))
    assert table.entries().isEmpty()


def test_backlog_is_batched_by_ascending_revision_id(spark, awkward_dir):
    revisions_df = read_table(spark, awkward_dir, "language_revisions")
    ids_per_batch = [
        sorted(row["revision_id"] for row in batch_df.collect())
        for batch_df in split_into_loads(revisions_df, 3)
    ]
    assert all(ids_per_batch) and len(ids_per_batch) == 3
    assert sum(ids_per_batch, []) == sorted(
        row["revision_id"] for row in revisions_df.collect()
    )


def test_deletion_closes_status_period_and_no_transition_spans_it(spark):
    catalogue_df = make_dataframe(
        spark, "languages", [{"glottocode": "a", "status": "shifting"}]
    )
    revisions = [
        make_revision(9, "2024-01-01", "shifting"),
        make_revision(1, "2024-02-01", "overruled"),
        make_revision(2, "2024-02-01"),
        make_revision(3, "2024-03-01", deleted=True),
        make_revision(4, "2024-04-01", deleted=True),
        make_revision(5, "2024-05-01", "extinct"),
    ]
    revisions_df = make_dataframe(spark, "language_revisions", revisions)
    assert rows(history.status_periods(catalogue_df, revisions_df)) == [
        ("a", 1, "shifting", None, at("2024-02-01")),
        ("a", 2, None, at("2024-02-01"), at("2024-03-01")),
        ("a", 3, "extinct", at("2024-05-01"), None),
    ]
    assert rows(history.count_transitions(catalogue_df, revisions_df)) == [
        ("shifting", None, 1, 1)
    ]
