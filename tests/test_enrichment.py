"""Tests for building attribute rows from lookup results and the graph dump. Service responses are synthetic."""

import json

from langcensus.plans import enrichment, knowledge_graph
from tests.support import at, exported, make_dataframe, rows, write_tables

COLUMNS = (
    "batch_id",
    "pos",
    "iso",
    "wd",
    "wd_label",
    "egids_label",
    "writing_system_label",
    "family_label",
)
BINDINGS = [
    (0, 0, "aaa", "http://e/Q1", "Alpha", "vigorous", "Latin", "North"),
    (0, 1, "aaa", "http://e/Q1", "Alpha", None, "Arabic", "South"),
    (0, 2, "aaa", "http://e/Q2", "Q2", "http://e/x", "Latin", "httpish"),
    (0, 3, "BBB", "http://e/Q3", "Beta", None, None, None),
    (1, 0, "ccc", "Q5", "http-name", None, "http://e/y", None),
]


def bindings(spark, records):
    return make_dataframe(
        spark, "lookup_bindings", [dict(zip(COLUMNS, record)) for record in records]
    )


def test_selects_last_valid_value_per_attribute(spark):
    for bindings_df in (
        bindings(spark, BINDINGS).coalesce(1),
        bindings(spark, BINDINGS[::-1] * 2).repartition(5),
    ):
        assert rows(enrichment.build_attribute_table(bindings_df)) == [
            ("aaa", "Q2", "Q2", "vigorous", "Arabic; Latin", "South"),
            ("ccc", "Q5", "http-name", "", "", ""),
        ]


def test_upsert_is_non_destructive_and_idempotent(spark, warehouse):
    enrichment.upsert_bindings(bindings(spark, BINDINGS), warehouse)
    updates_df = bindings(
        spark,
        [
            (0, 0, "aaa", "", "Alef", None, "Greek; Old", "http://e/z"),
            (0, 1, "ddd", *[None] * 5),
        ],
    )
    expected = [
        (
            "aaa",
            "Q2",
            "Alef",
            "vigorous",
            "Arabic; Greek; Old; Latin",
            "South",
            "updated",
        ),
        ("ccc", "Q5", "http-name", "", "", "", "unchanged"),
        ("ddd", "", "", "", "", "", "inserted"),
    ]
    assert rows(enrichment.upsert_bindings(updates_df, warehouse)) == expected
    assert rows(enrichment.upsert_bindings(updates_df, warehouse)) == [
        (*row[:-1], "unchanged") for row in expected
    ]


def test_build_records_failed_batches_and_exports_before_validation(
    spark, tmp_path, warehouse
):
    labels = {"aaa": "Alpha", "bbb": "x" * 201, "zzz": "Stray"}
    response_bindings = [
        {"iso": {"value": code}, "wdLabel": {"value": name}}
        for code, name in labels.items()
    ]
    body = {"results": {"bindings": response_bindings}}
    responses = [
        {
            "batch_id": batch_id,
            "attempt": attempt,
            "codes": [],
            "http_status": status,
            "body": json.dumps(body),
        }
        | {"fetched_at": at("2024-05-01")}
        for batch_id, attempt, status in [
            (1, 1, 429),
            (1, 2, 200),
            (2, 1, 500),
            (2, 4, 200),
        ]
    ]
    catalogue = [{"iso639_3": code} for code in ("aaa\xa0", "bbb", "ccc")]
    data_dir = write_tables(
        tmp_path / "data", lookup_responses=responses, languages=catalogue
    )

    assert rows(enrichment.build_enrichment(spark, data_dir, warehouse.root)) == [
        ("aaa", "", "Alpha", "", "", "")
    ]
    assert rows(warehouse.read(enrichment.UNANSWERED_BATCHES_TABLE)) == [(2,)]
    assert {
        row["iso639_3"]: row["wd_label"]
        for row in exported(warehouse, enrichment.EXPORT_PATH)
    } == labels
    assert rows(
        warehouse.read(enrichment.QUARANTINE_TABLE).select("iso639_3", "reason")
    ) == [
        ("bbb", "wd_label passes its limit of 200"),
        ("zzz", "iso639_3 is not in the catalogue"),
    ]
    assert warehouse.note("enrichment.coverage") == {
        "matched_codes": 2,
        "catalogue_codes": 3,
        "coverage_percent": 66.7,
    }


def test_language_requires_one_instance_edge_and_zero_or_more_subclass_edges(
    spark, tmp_path
):
    triples = """
        Q1 P220 aaa, Q1 P31 Q34770, Q1 P282 Q20, Q1 P282 Q21, Q1 P279 Q30, Q1 P279 Q31,
        Q2 P220 bbb, Q2 P31 Q10, Q10 P279 Q11, Q11 P279 Q10, Q11 P279 Q34770,
        Q3 P220 ccc, Q3 P279 Q34770, Q4 P220 ddd, Q4 P31 Q34770"""
    data_dir = write_tables(
        tmp_path,
        graph_triples=[
            dict(zip("spo", triple.split())) for triple in triples.split(",")
        ],
        entity_labels=[
            {"entity": "Q20", "lang": "en", "label": "Latin"},
            {"entity": "Q21", "lang": "fr", "label": "arabe"},
        ],
        languages=[{"iso639_3": code} for code in ("aaa", "bbb", "ccc")],
    )
    assert [
        row[0] for row in rows(knowledge_graph.graph_bindings(spark, data_dir))
    ] == ["aaa"] * 4 + ["bbb"]
    assert rows(knowledge_graph.build_enrichment_from_graph(spark, data_dir)) == [
        ("aaa", "Q1", "Q1", "", "Latin; Q21", "Q31"),
        ("bbb", "Q2", "Q2", "", "", ""),
    ]
