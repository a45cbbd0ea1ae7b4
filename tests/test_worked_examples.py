"""Test the data quality checks and analyses against hand-calculated results for a small synthetic census."""

import datetime
import json

import pytest

from langcensus.cli import find_jobs
from langcensus.plans.profiles import language_profiles
from tests.support import assert_rows_equal, at, write_tables

NOT_ENDANGERED = "not endangered"


def make_records(columns, *records):
    return [dict(zip(columns.split(), record)) for record in records]


def make_response_body(**labels):
    bindings = [
        {"iso": {"value": code}, "wdLabel": {"value": label}}
        for code, label in labels.items()
    ]
    return json.dumps({"results": {"bindings": bindings}})


CENSUS = {
    "languages": make_records(
        "glottocode iso639_3 name level status countries macroareas latitude longitude",
        ("a1", "aaa", "Alpha", "language", NOT_ENDANGERED, "PG, ID", "North", 1.0, 2.0),
        (
            "a2",
            "aaa",
            " ALPHA",
            "language",
            NOT_ENDANGERED,
            "PG,PG,",
            "North",
            1.0,
            None,
        ),
        ("a3", "aaa\t", "", "language", "shifting", "", "North", None, None),
        ("b1", "bbb", "Beta", "language", "shifting", "PG", "North,South", 0.0, 0.0),
        ("c1", "ccc", "𝔸" * 100, "language", "moribund", "PG", None, 0.0, 0.0),
        ("d1", "ddd", "Delta", "language", "extinct", "pg", None, 0.0, 0.0),
        ("n1", "nan", None, "language", None, None, None, 0.0, 0.0),
        ("x1", None, None, None, "x" * 21, None, None, 0.0, 0.0),
        ("x2", None, "NULL", "language", None, None, None, 0.0, 0.0),
    ),
    "language_revisions": make_records(
        "revision_id revised_at deleted glottocode status countries",
        *[(7, at("2025-12-01"), False, "b1", "extinct", "PG")] * 2,
        (6, at("2025-12-01"), False, "b1", NOT_ENDANGERED, "PG"),
        (1, at("2025-11-30 23:59:59"), True, "d1"),
    ),
    "people_groups": make_records(
        "record_id rol3 primary_language_name population_pgac",
        *[(1, "aaa", "alpha ", "100")] * 2,
        (2, " AAA", None, "1e2"),
        (3, "bbb", "Bet", "100.5"),
        (3, "bbb", "", "1,200"),
        (4, "ccc", " Gamma", "-3000000000"),
        *[(5, "ZZZ", "Omega", None)] * 2,
        (6, None, "Keyless", "9"),
    ),
    "lookup_bindings": make_records(
        "batch_id pos iso wd wd_label egids_label writing_system_label",
        *[(1, 9, "aaa", "x/Q1", "Old", "6a", "Latin")] * 2,
        (2, 0, "aaa", "Q1", "Alpha", "http://unresolved", "Runic"),
        (2, 1, "aaa", None, "Alpha", "", "httpish"),
        (2, 2, "nan", None, "Nu"),
        (2, 3, "zzz", "Q9", "Omega"),
        (2, 4, "BBB", "Q2", "Wrong case"),
    ),
    "lookup_responses": make_records(
        "batch_id attempt codes http_status body",
        *[(1, 1, ["bbb", "ccc", "bbb", None], 429, "")] * 2,
        (1, 2, ["bbb", "ccc"], 200, make_response_body(bbb="Beta")[:-1]),
        (1, 3, ["bbb", "ccc"], 200, make_response_body(bbb="Beta")),
        (2, 1, ["ddd"], None, None),
        (2, 3, ["ddd"], 500, make_response_body(ddd="Delta")),
        (2, 4, ["ddd"], 200, make_response_body(ddd="Delta")),
    ),
    "graph_triples": make_records(
        "s p o",
        *(
            (entity, "P220", code)
            for entity, code in {
                "Q1": "aaa",
                "Q2": "bbb",
                "Q9": "zzz",
                "Q3": " ccc",
            }.items()
        ),
        *((entity, "P31", "Q34770") for entity in ("Q1", "Q2", "Q9")),
    ),
    "entity_labels": make_records(
        "entity lang label",
        ("Q1", "en", "Alef"),
        ("Q2", "en", "Beta"),
        ("Q9", "en", "Omega"),
    ),
    "tree_files": make_records(
        "path",
        ("a/twin/md.ini",),
        ("b/twin/md.ini",),
        ("c/twin/MD.INI",),
        ("Twin/md.ini",),
    ),
}

MONTHS = [
    datetime.date(year, month, 1) for year in (2024, 2025) for month in range(1, 13)
]
STATUSES = [
    NOT_ENDANGERED,
    "threatened",
    "shifting",
    "moribund",
    "nearly extinct",
    "extinct",
]
CURRENT_STATUS_COUNTS = {
    "PG": {NOT_ENDANGERED: 2, "moribund": 1, "extinct": 1},
    "ID": {NOT_ENDANGERED: 1},
}

EXPECTED = {
    "check_unique": [("iso639_3", "aaa", 2), ("glottocode", "twin", 2)],
    "check_not_null": [
        ("n1", "name"),
        ("x1", "iso639_3"),
        ("x1", "name"),
        ("x1", "level"),
        ("x2", "iso639_3"),
    ],
    "check_column_bounds": [
        ("catalogue", "a3", "iso639_3", 4, 3),
        ("catalogue", "x1", "status", 21, 20),
        ("speakers", "ccc", "speaker_count", -3_000_000_000, -(2**31)),
    ],
    "check_foreign_key": [("people_groups", "zzz", 2), ("lookup_bindings", "zzz", 1)],
    "key_coverage": [
        ("people_groups", 5, 3, 60.0),
        ("lookup_bindings", 5, 2, 40.0),
        ("graph_triples", 5, 2, 40.0),
    ],
    "lookup_retry_audit": [(1, 3, 2, 15, 2, 1), (2, None, 2, 25, 1, 1)],
    "pending_lookups": [(1, 1, '"ddd"')],
    "attribute_agreement": [
        ("wd_qid", 1, 0, 0, 1),
        ("wd_label", 1, 1, 1, 0),
        ("egids_status", 0, 0, 1, 0),
        ("writing_systems", 0, 0, 1, 0),
    ],
    "speaker_inflation": [("aaa", 1, 300, 200, 100)],
    "binding_conflicts": [("aaa", "wd_label", 2, "Alpha", 3, 2)],
    "group_record_quality": [
        ("aaa", True, 3, 1, 0, 0, 1),
        ("bbb", True, 2, 0, 1, 0, 1),
        ("ccc", True, 1, 0, 0, 1, 0),
        ("zzz", False, 2, 1, 2, 0, 0),
        (None, False, 1, 0, 0, 0, 0),
    ],
    "name_disagreements": [
        ("ccc", "speakers", " Gamma", 1),
        ("nan", "enrichment", "Nu", 0),
    ],
    "source_gaps_by_macroarea": [
        ("North", 3, 0, 2, 0, 0, 0),
        ("North,South", 1, 0, 0, 0, 1, 0),
        (None, 5, 2, 0, 4, 4, 3),
    ],
    "preservation_by_month": [
        *((month, "PG", 5, 3, int(month == MONTHS[-1]), 0.6) for month in MONTHS),
        *((month, country, 1, 1, 0, 1.0) for month in MONTHS for country in ("ID", "")),
        *((month, "pg", 1, 0, 1, 0.0) for month in MONTHS[:-2]),
    ],
    "speakers_by_status": [
        (NOT_ENDANGERED, 1, 1, 300, 300.0),
        ("shifting", 2, 2, 400, 200.0),
        ("moribund", 1, 1, -3_000_000_000, -3e9),
        ("extinct", 1, 0, 0, None),
        (None, 1, 0, 0, None),
    ],
    "country_speaker_diversity": [
        ("PG", 2, 400, "aaa", 0.375),
        ("ID", 1, 300, "aaa", 0.0),
    ],
    "country_watchlist": [("PG", 1, "bbb", 100)],
    "speaker_concentration": [("aaa", 300, 1, 0.75, 0.75), ("bbb", 100, 2, 0.25, 1.0)],
    "status_vs_egids": [
        (NOT_ENDANGERED, "6a", 2, 1.0),
        ("shifting", "6a", 1, 0.5),
        ("shifting", "", 1, 0.5),
        (None, "", 2, 1.0),
        *((status, "", 1, 1.0) for status in ("moribund", "extinct", "x" * 21)),
    ],
    "endangerment_by_script": [
        ("Latin", 1, 3, 1, 0.333),
        ("Runic", 1, 3, 1, 0.333),
        (None, 4, 4, 3, 0.75),
    ],
    "forecast_endangerment": [
        (country, period, status, float(counts.get(status, 0)))
        for country, counts in CURRENT_STATUS_COUNTS.items()
        for period in range(11)
        for status in STATUSES
    ],
}


@pytest.fixture(scope="module")
def census_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("census"), **CENSUS)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_result(spark, census_dir, job):
    assert_rows_equal(find_jobs()[job](spark, census_dir), EXPECTED[job])


def test_profiles_distinguish_missing_row_from_missing_attribute(spark, census_dir):
    profiles_df = language_profiles(spark, census_dir)
    assert profiles_df.count() == len(CENSUS["languages"])
    assert_rows_equal(
        profiles_df.where("glottocode IN ('a3', 'b1', 'n1', 'x2')"),
        [
            (
                "a3",
                "",
                "shifting",
                "aaa",
                "alpha ",
                300,
                "Q1",
                "Alpha",
                "6a",
                "Latin; Runic",
                "",
            ),
            ("b1", "Beta", "shifting", "bbb", "", 100, *[None] * 5),
            ("n1", None, None, "nan", None, None, "", "Nu", "", "", ""),
            ("x2", "NULL", *[None] * 9),
        ],
    )


def test_watchlist_limits_to_five_languages_and_breaks_ties_by_code(spark, tmp_path):
    speaker_counts = {
        "ggg": 1,
        "bbb": 2,
        "aaa": 2,
        "ccc": 3,
        "eee": 4,
        "ddd": 4,
        "fff": 0,
    }
    data_dir = write_tables(
        tmp_path,
        languages=make_records(
            "iso639_3 status countries",
            *((code, "threatened", "PG") for code in speaker_counts),
        ),
        people_groups=make_records(
            "rol3 population_pgac",
            *((code, str(count)) for code, count in speaker_counts.items()),
        ),
    )
    expected = [
        ("PG", rank, code, speaker_counts[code])
        for rank, code in enumerate(["ggg", "aaa", "bbb", "ccc", "ddd"], 1)
    ]
    assert_rows_equal(find_jobs()["country_watchlist"](spark, data_dir), expected)


def test_forecast_halves_count_each_period_at_50_percent_transition_rate(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        languages=make_records(
            "glottocode status countries",
            ("a", "shifting", "PG"),
            ("b", "shifting"),
            ("c", "shifting"),
        ),
        language_revisions=make_records(
            "revision_id revised_at deleted glottocode status",
            (1, at("2024-01-01"), False, "b", "extinct"),
            (2, at("2024-01-01"), False, "c", "unknown"),
        ),
    )
    expected = [
        (
            "PG",
            period,
            status,
            {"shifting": 0.5**period, "extinct": 1 - 0.5**period}.get(status, 0.0),
        )
        for period in range(11)
        for status in STATUSES
    ]
    assert_rows_equal(find_jobs()["forecast_endangerment"](spark, data_dir), expected)
