"""Test the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from langcensus.plans import (
    enrichment,
    geography,
    history,
    quality,
    reports,
    speakers,
    tree,
)
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.revisions import RevisedCatalogue
from langcensus.sources import pages, responses
from langcensus.sources.tables import read_table
from tests.support import make_dataframe, get_physical_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def make_job_from_operator(operator):
    def job(spark, data_dir):
        people_groups_df, catalogue_df = (
            read_table(spark, data_dir, name) for name in ("people_groups", "languages")
        )
        return operator(people_groups_df, broadcast_known_codes(catalogue_df))

    return job


def columns_read(plan):
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (reports.language_count, set()),
        (reports.countries_by_preservation, {"countries", "status"}),
        (geography.endangerment_grid, {"latitude", "longitude", "status"}),
        (
            make_job_from_operator(speakers.speaker_totals),
            {"rol3", "population_pgac", "iso639_3"},
        ),
        (
            history.status_transitions,
            {"glottocode", "status", "revised_at", "revision_id", "deleted"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, job, columns):
    assert columns_read(get_physical_plan(job(spark, small_dir))) == columns


@pytest.mark.parametrize(
    "job",
    [reports.preservation_monitor, enrichment.fold_bindings, tree.family_endangerment],
)
def test_single_shuffle_after_partial_aggregation(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan.split("Exchange hashpartitioning")[1]


@pytest.mark.parametrize(
    "job",
    [
        make_job_from_operator(speakers.speaker_table),
        enrichment.binding_conflicts,
        pages.crawl_audit,
    ],
)
def test_plan_avoids_windows_single_partitions_and_python_udfs(spark, small_dir, job):
    assert not re.search(
        "Window|SinglePartition|Python", get_physical_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        geography.shared_languages,
        geography.nearest_safe_language,
        quality.link_codeless_names,
    ],
)
def test_pair_generation_avoids_cross_join(spark, small_dir, job):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_physical_plan(job(spark, small_dir))
    )


def test_downstream_filters_do_not_reparse_documents(spark, small_dir):
    files_df, pages_df = (
        read_table(spark, small_dir, name) for name in ("tree_files", "group_pages")
    )
    assert (
        get_physical_plan(tree.catalogue_candidates(files_df).where("name > ''")).count(
            "read_ini("
        )
        == 1
    )
    assert (
        get_physical_plan(pages.find_stops(pages.summarise_pages(pages_df))).count(
            "from_json("
        )
        == 1
    )
    assert (
        get_physical_plan(
            responses.flatten_bindings(spark, small_dir).where("iso > ''")
        ).count("from_json(")
        == 1
    )


def test_record_extraction_does_not_reread_or_shuffle_page_bodies(spark, small_dir):
    plan = get_physical_plan(pages.scan_json_pages(spark, small_dir))
    assert not re.search("body|from_json|Exchange hashpartitioning", plan)


def test_small_revision_batch_pushes_down_bucket_filter(spark, small_dir, warehouse):
    table = RevisedCatalogue(warehouse)
    table.start_from(read_table(spark, small_dir, "languages"))
    changes_df = table.changes(
        make_dataframe(
            spark,
            "language_revisions",
            [{"glottocode": "abcd1234"}, {"glottocode": "b"}],
        )
    )
    assert re.search(
        r"PushedFilters: \[In\(bucket, \[\d+,\d+\]\)", get_physical_plan(changes_df)
    )
