import os
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, raise_error, when

from langcensus.operators.concurrency import run_concurrently
from langcensus.schemas import CATALOGUE, ENRICHMENT, SPEAKERS
from langcensus.sources.files import Folder
from langcensus.sources.loading import LoadRejectedError, reload_table
from langcensus.sources.tables import create_local_dataframe
from langcensus.sources.warehouse import Warehouse
from tests.support import make_dataframe, rows

VALID_ENTRY = {
    "glottocode": "alph1001",
    "name": "Alpha",
    "level": "language",
    "iso639_3": "aaa",
    "countries": "x" * 150,
}
OTHER_VALID_ENTRY = VALID_ENTRY | {"glottocode": "beta1001", "iso639_3": "bbb"}


def speakers(spark, *codes):
    return create_local_dataframe(
        spark, [(code, None, 5) for code in codes], SPEAKERS.schema
    )


@pytest.fixture
def loaded(spark, warehouse):
    reload_table(
        warehouse, CATALOGUE, make_dataframe(spark, "languages", [VALID_ENTRY])
    )
    reload_table(warehouse, SPEAKERS, speakers(spark, "aaa"))
    return warehouse


def snapshot_tables(warehouse):
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return [rows(reopened.read(table.name)) for table in (CATALOGUE, SPEAKERS)]


@pytest.mark.parametrize(
    "offered, reasons",
    [
        ([OTHER_VALID_ENTRY, VALID_ENTRY | {"name": None}], ["name is missing"]),
        (
            [OTHER_VALID_ENTRY, VALID_ENTRY | {"countries": "x" * 151, "level": None}],
            ["level is missing; countries passes its limit of 150"],
        ),
        (
            [OTHER_VALID_ENTRY, VALID_ENTRY, VALID_ENTRY | {"name": "Again"}],
            ["glottocode is repeated"] * 2,
        ),
        ([], []),
    ],
)
def test_rejected_load_leaves_tables_unchanged_and_reports_invalid_rows(
    spark, loaded, offered, reasons
):
    before = snapshot_tables(loaded)
    with pytest.raises(LoadRejectedError) as exc_info:
        reload_table(loaded, CATALOGUE, make_dataframe(spark, "languages", offered))
    assert (exc_info.value.offered_rows, exc_info.value.bad_rows) == (
        len(offered),
        len(reasons),
    )
    assert snapshot_tables(loaded) == before
    assert (
        not reasons
        or [row["reason"] for row in loaded.read("refused/catalogue").collect()]
        == reasons
    )


def test_foreign_key_violation_is_rejected(spark, loaded):
    with pytest.raises(LoadRejectedError):
        reload_table(loaded, SPEAKERS, speakers(spark, "aaa", "zzz"))
    assert rows(loaded.read("refused/speakers")) == [
        ("zzz", None, 5, "iso639_3 has no parent")
    ]


def test_publish_is_atomic_on_partial_failure(spark, loaded):
    before = snapshot_tables(loaded)
    failing_df = spark.range(100, numPartitions=4).select(
        when(col("id") < 90, "aaa").otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        loaded.publish(
            {
                CATALOGUE.name: make_dataframe(spark, "languages", [OTHER_VALID_ENTRY]),
                SPEAKERS.name: failing_df.toDF("iso639_3"),
            }
        )
    assert snapshot_tables(loaded) == before


def test_parent_reload_truncates_child_tables_recursively(spark, loaded):
    grandchild = replace(SPEAKERS, name="grandchild", refers_to=SPEAKERS.name)
    reload_table(loaded, grandchild, speakers(spark, "aaa"))
    reload_table(
        loaded,
        CATALOGUE,
        make_dataframe(spark, "languages", [VALID_ENTRY, OTHER_VALID_ENTRY]),
    )
    assert [
        loaded.read(name).count() for name in ("catalogue", "speakers", "grandchild")
    ] == [2, 0, 0]
    assert loaded.read("speakers").dtypes == list(SPEAKERS.columns.items())


def test_child_reload_leaves_other_tables_unchanged(spark, loaded):
    before = snapshot_tables(loaded)
    for _ in range(2):
        reload_table(
            loaded,
            ENRICHMENT,
            create_local_dataframe(spark, [("aaa", *[""] * 5)], ENRICHMENT.schema),
        )
    assert snapshot_tables(loaded) == before and loaded.read("enrichment").count() == 1


def test_create_and_drop_are_idempotent(loaded):
    loaded.create(CATALOGUE)
    assert loaded.row_count("catalogue") == 1
    for _ in range(2):
        loaded.drop("catalogue")
    assert not loaded.exists("catalogue") and loaded.row_count("speakers") == 0


def test_read_snapshot_is_isolated_from_reload(spark, loaded):
    snapshot_df = loaded.read("catalogue")
    reload_table(
        loaded, CATALOGUE, make_dataframe(spark, "languages", [OTHER_VALID_ENTRY])
    )
    assert snapshot_df.first()["glottocode"] == "alph1001"


def test_reopened_warehouse_reads_latest_commit(spark, warehouse):
    for number in range(1, 40):
        warehouse.commit(notes={"number": number})
        assert Warehouse(spark, warehouse.root).note("number") == number


def test_concurrent_commits_do_not_lose_updates(spark, warehouse):
    writers = [
        partial(Warehouse(spark, warehouse.root).commit, notes={str(number): number})
        for number in range(12)
    ]
    run_concurrently(spark, *writers)
    assert [warehouse.note(str(number)) for number in range(12)] == list(range(12))


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("a.json", "fïrst")
    with pytest.raises(FileExistsError):
        folder.create("a.json", "second")
    assert folder.read("a.json") == "fïrst"


def test_small_appends_are_compacted(spark, warehouse):
    for number in range(7):
        warehouse.commit(
            append=[
                warehouse.stage(
                    "numbers", spark.range(number, number + 1, numPartitions=1)
                )
            ]
        )
        warehouse.merge_small_loads("numbers", max_loads=4)
    assert len(warehouse.locations("numbers")) <= 4
    assert (
        rows(warehouse.read("numbers")) == rows(spark.range(7))
        and warehouse.row_count("numbers") == 7
    )


def test_cleanup_deletes_only_superseded_data_from_same_run(spark, warehouse):
    def publish(target):
        target.publish({"numbers": spark.range(1)})
        return target.locations("numbers")[0].removeprefix("file:")

    folders = [
        publish(Warehouse(spark, warehouse.root)),
        publish(warehouse),
        publish(warehouse),
    ]
    warehouse.tidy()
    assert list(map(os.path.exists, folders)) == [True, True, True]
    warehouse.tidy(grace_seconds=0)
    assert list(map(os.path.exists, folders)) == [True, False, True]
