"""Tests for fixed-path exports, chained builds, and the database with its foreign keys."""

import os

import pytest

from langcensus.plans import catalogue, enrichment, reports, speakers
from langcensus.sources.loading import LoadRejectedError
from langcensus.sources.tables import read_table
from tests.support import exported, rows, write_tables

ENTRY = {
    "glottocode": "alph1001",
    "name": "Alpha ",
    "level": "language",
    "iso639_3": "aaa",
    "countries": "",
}
FILE = {
    "path": "tree/beta1001/md.ini",
    "content": "[core]\nname = Beta\nlevel = language\niso639-3 = bbb",
}
PAGE = {
    "crawl_id": 1,
    "page": 1,
    "http_status": 200,
    "body": '[{"ROL3":"aaa"},{"ROL3":"bbb"},{"ROL3":"ccc"}]',
}


def test_reports_can_be_read_without_manifest(spark, tmp_path, warehouse):
    for entries in ([ENTRY] * 2, [ENTRY]):
        reports.publish_reports(
            spark,
            write_tables(tmp_path / str(len(entries)), languages=entries),
            warehouse.root,
        )
    assert rows(spark.read.parquet(f"{warehouse.root}/reports/language_count")) == [
        (1,)
    ]
    assert (
        len(
            [
                name
                for name in os.listdir(tmp_path / "warehouse/_manifests")
                if name.endswith(".json")
            ]
        )
        == 4
    )


def test_build_uses_specified_catalogue_source(spark, tmp_path, warehouse):
    missing_name_file = {
        "path": "tree/gamm1001/md.ini",
        "content": "[core]\nlevel = language\niso639-3 = ccc\nlatitude = 4,5",
    }
    data_dir = write_tables(
        tmp_path / "data",
        languages=[ENTRY],
        tree_files=[FILE, missing_name_file],
        group_pages=[PAGE],
    )
    catalogue.build_catalogue(spark, data_dir, warehouse.root)
    for source, codes in {
        "languages": ["aaa"],
        "loaded": ["bbb"],
        "exported": ["bbb", "ccc"],
    }.items():
        assert [
            row[0]
            for row in rows(
                speakers.build_speakers(spark, data_dir, warehouse.root, source)
            )
        ] == codes


def test_empty_build_is_loaded_only_with_allow_empty(
    spark, tmp_path, empty_dir, warehouse
):
    data_dir = write_tables(tmp_path / "data", languages=[ENTRY], group_pages=[PAGE])
    speakers.build_speakers(spark, data_dir, warehouse.root)
    for build in (speakers.build_speakers, enrichment.build_enrichment):
        with pytest.raises(LoadRejectedError):
            build(spark, empty_dir, warehouse.root, allow_empty=False)
    assert (
        warehouse.row_count("speakers")
        == len(list(exported(warehouse, speakers.EXPORT_PATH)))
        == 1
    )
    speakers.build_speakers(spark, empty_dir, warehouse.root, allow_empty=True)
    assert (
        warehouse.row_count("speakers")
        == len(list(exported(warehouse, speakers.EXPORT_PATH)))
        == 0
    )
