import pytest

from langcensus.plans import refresh
from langcensus.plans.refresh_sql import COUNTRY_METRICS
from langcensus.sources.files import Folder
from langcensus.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import assert_matches_sql, rows, read_records, write_tables


def snapshot_tables(warehouse):
    return {name: rows(warehouse.read(name)) for name in warehouse.table_names()}


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("unbroken")))
    assert refresh.refresh_warehouse(warehouse, awkward_dir) == list(refresh.STAGES)
    return warehouse


def test_metrics_use_refreshed_catalogue(spark, data_dir, tmp_path):
    reference_dir = write_tables(
        tmp_path,
        languages=brute_force.loaded(read_records(data_dir, "tree_files")).values(),
        **{
            name: read_records(data_dir, name)
            for name in ("group_pages", "lookup_responses")
        },
    )
    assert_matches_sql(
        refresh.full_refresh(spark, data_dir), reference_dir, COUNTRY_METRICS
    )


@pytest.mark.parametrize("commits", [2, 3, 8])
def test_resumed_refresh_matches_uninterrupted_run(
    spark, awkward_dir, unbroken, warehouse, monkeypatch, commits
):
    original_create = Folder.create
    remaining_commits = iter(range(commits))

    def create_or_interrupt(folder, name, text):
        if next(remaining_commits, None) is None:
            raise InterruptedError
        original_create(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create", create_or_interrupt)
        refresh.refresh_warehouse(warehouse, awkward_dir)

    reopened = Warehouse(spark, warehouse.root)
    completed_stages = {
        stage for stage in refresh.STAGES if reopened.note(f"refresh.{stage}")
    }
    assert ("catalogue" in completed_stages) == (commits > 2)
    assert (
        set(refresh.refresh_warehouse(reopened, awkward_dir))
        == set(refresh.STAGES) - completed_stages
    )
    assert snapshot_tables(reopened) == snapshot_tables(unbroken)


def test_refresh_after_completed_run_reruns_all_stages_idempotently(
    awkward_dir, unbroken
):
    before = snapshot_tables(unbroken)
    assert refresh.refresh_warehouse(unbroken, awkward_dir) == list(refresh.STAGES)
    assert snapshot_tables(unbroken) == before


def test_catalogue_failure_skips_downstream_stages(awkward_dir, warehouse, tmp_path):
    with pytest.raises(Exception, match="no such tree"):
        refresh.refresh_warehouse(
            warehouse, awkward_dir, str(tmp_path / "no such tree")
        )
    assert warehouse.table_names() == []
