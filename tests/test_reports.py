import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from langcensus.plans import reports
from langcensus.sources.warehouse import Warehouse
from tests.awkward import ODD_STATUSES, STATUSES
from tests.support import make_dataframe, rows, write_tables

ENTRIES = [
    dict(zip(("countries", "macroareas", "status"), entry))
    for entry in [
        ("PG,ID", "Isles", "not endangered"),
        ("PG", "Isles", "threatened"),
        ("PG, AU", "South,Isles", "shifting"),
        ("AU", "South", "extinct"),
        ("AU", "South", "nearly extinct"),
        ("", "", "moribund"),
        ("PG", "Isles", None),
        ("TW", "North", "not endangered"),
    ]
]


def test_monitor_counts_null_status_only_in_total(spark):
    assert rows(
        reports.summarise_country_statuses(make_dataframe(spark, "languages", ENTRIES))
    ) == [
        ("AU", 0, 0, 0, 1, 1, 1, 3, 0.0),
        ("ID", 1, 0, 0, 0, 0, 0, 1, 1.0),
        ("PG", 1, 1, 0, 1, 0, 0, 4, 0.25),
        ("TW", 1, 0, 0, 0, 0, 0, 1, 1.0),
    ]


@pytest.mark.parametrize(
    "job, ranking",
    [
        (reports.countries_by_richness, [("PG", 1), ("AU", 2), ("ID", 3), ("TW", 3)]),
        (
            reports.countries_by_preservation,
            [("ID", 1), ("TW", 1), ("PG", 3), ("AU", 4)],
        ),
        (reports.countries_by_extinction, [("AU", 1), ("ID", 2), ("PG", 2), ("TW", 2)]),
        (
            reports.endangerment_by_macroarea,
            [("", 1), ("South", 1), ("South,Isles", 1), ("Isles", 4), ("North", 5)],
        ),
    ],
)
def test_reports_are_sorted_by_rank(spark, tmp_path, job, ranking):
    assert [
        (row[0], row["rank"])
        for row in job(spark, write_tables(tmp_path, languages=ENTRIES)).collect()
    ] == ranking


ENTRY_STRATEGY = st.fixed_dictionaries(
    {
        "countries": st.none() | st.text("AB, ", max_size=6),
        "status": st.sampled_from(STATUSES + ODD_STATUSES),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(ENTRY_STRATEGY, max_size=30), st.integers(1, 5))
def test_totals_reconcile_under_any_partitioning(spark, entries, partitions):
    catalogue_df = make_dataframe(spark, "languages", entries).repartition(partitions)
    expected_total = sum(
        entry["countries"].count(",") + 1 for entry in entries if entry["countries"]
    )
    monitor_rows = reports.summarise_country_statuses(catalogue_df).collect()
    assert sum(
        count for _, count in rows(reports.count_entries(catalogue_df, "status"))
    ) == len(entries)
    assert sum(row["languages_in_total"] for row in monitor_rows) == expected_total
    assert all(0 <= row["preservation_coefficient"] <= 1 for row in monitor_rows)


def test_republishing_overwrites_reports_and_views_reflect_latest_catalogue(
    spark, tmp_path, awkward_dir, warehouse
):
    reports.publish_reports(spark, awkward_dir, warehouse.root)
    reports.publish_reports(
        spark, write_tables(tmp_path / "data", languages=ENTRIES), warehouse.root
    )
    assert rows(warehouse.read("reports/language_count")) == [(8,)]
    richness_rows = warehouse.read("reports/countries_by_richness").collect()
    assert [row["country"] for row in richness_rows] == ["PG", "AU", "ID", "TW"]
    assert spark.table("language_countries").count() == 9

    Warehouse(spark, warehouse.root).publish(
        {"catalogue": make_dataframe(spark, "languages", ENTRIES[-1:])}
    )
    assert rows(
        spark.sql("SELECT country, languages_in_total FROM preservation_monitor")
    ) == [("TW", 1)]
