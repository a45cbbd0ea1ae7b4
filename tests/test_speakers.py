"""Test building the speaker table from pages and records. All service responses are synthetic."""

import json

import pytest

from langcensus.plans import speakers
from langcensus.plans.codes import broadcast_known_codes
from langcensus.sources.pages import crawl_audit, scan_json_pages
from tests.support import at, exported, make_dataframe, rows, write_tables

CATALOGUE = [
    {"iso639_3": code}
    for code in ("aaa", " aaa ", "bbb", "ccc", "ddd", "nan", "EEE", "ab", None)
]
RECORDS = [
    ("aaa", "Alpha", "100"),
    (" AAA ", "Alpha", "1e3"),
    ("aaa", "Aleph", "unknown"),
    ("bbb", "Beta", "1.6"),
    ("bbb", "Bet", "1.6"),
    ("ccc", None, None),
    ("nan", "Nu", "7"),
    ("zzz", "Orphan", "5"),
    (None, "Keyless", "9"),
]
EXPECTED = [
    ("aaa", "Alpha", 1100),
    ("bbb", "Bet", 3),
    ("ccc", None, 0),
    ("nan", "Nu", 7),
]


def flat(records):
    return [
        dict(zip(("rol3", "primary_language_name", "population_pgac"), record))
        for record in records
    ]


def page(crawl_id, page_number, body):
    return {
        "crawl_id": crawl_id,
        "page": page_number,
        "http_status": 200,
        "body": body,
        "fetched_at": at("2024-05-01"),
    }


def test_breaks_name_ties_lexicographically_and_truncates_after_summing(spark):
    known_codes = broadcast_known_codes(make_dataframe(spark, "languages", CATALOGUE))
    for num_partitions in (1, 7):
        people_groups_df = make_dataframe(
            spark, "people_groups", flat(RECORDS)
        ).repartition(num_partitions)
        assert rows(speakers.speaker_table(people_groups_df, known_codes)) == EXPECTED


def test_build_rejects_incomplete_crawls_and_writes_exports(spark, tmp_path, warehouse):
    api_records = [
        dict(zip(("ROL3", "PrimaryLanguageName", "PopulationPGAC"), record))
        for record in RECORDS
    ]
    pages = [page(1, 1, json.dumps(api_records))] * 2 + [
        page(2, 1, json.dumps(api_records[:1] * 100)),
        page(3, 1, "[{"),
    ]
    data_dir = write_tables(tmp_path / "data", group_pages=pages, languages=CATALOGUE)
    for _ in range(2):
        assert (
            rows(speakers.build_speakers(spark, data_dir, warehouse.root)) == EXPECTED
        )
    assert rows(warehouse.read(speakers.REJECTED_CRAWLS_TABLE)) == [
        (2, "missing_page", 2),
        (3, "bad_body", 1),
    ]
    assert len(list(exported(warehouse, speakers.RAW_EXPORT_PATH))) == len(RECORDS)
    assert [row["iso639_3"] for row in exported(warehouse, speakers.EXPORT_PATH)] == [
        "aaa",
        "bbb",
        "ccc",
        "nan",
    ]
    assert warehouse.note("speakers.coverage") == {
        "matched_codes": 4,
        "catalogue_codes": 5,
        "coverage_percent": 80.0,
    }


def test_json_numeric_literals_are_preserved_verbatim(spark, tmp_path):
    literals = [
        "1.50",
        "1e3",
        "2.5E+2",
        "12000000.5",
        "-0",
        "-0.0",
        "-0e1",
        "0.1234567890123456789",
        "9" * 25,
    ]
    body = ",".join(
        f'{{"PrimaryLanguageName": "a\\":1.50", "PopulationPGAC" :\n{literal}}}'
        for literal in literals
    )
    actual = rows(
        scan_json_pages(
            spark, write_tables(tmp_path, group_pages=[page(1, 1, f"[{body}]")])
        )
    )
    assert [row[-2:] for row in actual] == [
        ('a":1.50', literal) for literal in literals
    ]


def test_crawl_audit_handles_boundary_page_numbers(spark, tmp_path):
    full_page_body = json.dumps([{}] * 100)
    pages = [
        page(1, 2**31 - 1, full_page_body),
        page(2, 0, "[]"),
        page(3, -1, full_page_body),
        page(3, 1, "[{}]"),
    ]
    assert rows(crawl_audit(spark, write_tables(tmp_path, group_pages=pages))) == [
        (1, "missing_page", 1, 0, 1),
        (2, "missing_page", 1, 0, 0),
        (3, "complete", 1, 1, 0),
    ]
