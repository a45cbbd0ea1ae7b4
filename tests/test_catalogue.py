import itertools
from collections import Counter

import pytest

from langcensus.plans import catalogue
from langcensus.schemas import CATALOGUE
from langcensus.sources.file_tree import read_file_tree
from langcensus.sources.loading import LoadRejectedError
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    exported,
    make_dataframe,
    rows,
    read_records,
    write_tables,
)


def write_file_tree(files, root):
    for file in files:
        (root / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / file["path"]).write_bytes((file["content"] or "").encode())
    return str(root)


def test_extracted_rows_are_exported_then_loaded_or_quarantined(
    spark, data_dir, warehouse
):
    files = read_records(data_dir, "tree_files")
    extracted = brute_force.extracted(files)
    loaded = brute_force.loaded(files)
    outcomes = {
        path: brute_force.classify_document(document)
        for path, document in brute_force.documents(files).items()
    }
    corrupt_paths = {
        path
        for path, outcome in outcomes.items()
        if outcome in ("malformed", "unreadable")
    }

    result_df = catalogue.build_catalogue(spark, data_dir, warehouse.root)

    assert result_df.dtypes == list(CATALOGUE.columns.items())
    assert_rows_equal(result_df, (entry.values() for entry in loaded.values()))
    assert_rows_equal(
        (row.values() for row in exported(warehouse, catalogue.EXPORT_PATH)),
        ([value or "" for value in entry.values()] for entry in extracted.values()),
    )
    quarantined = rows(
        warehouse.read(catalogue.QUARANTINE_TABLE).select("path", "reason")
    )
    assert sorted(path for path, _ in quarantined) == sorted(
        corrupt_paths | set(extracted) - set(loaded)
    )
    assert all(reason for _, reason in quarantined)
    code_counts = Counter(entry["iso639_3"] for entry in loaded.values())
    assert_rows_equal(
        warehouse.read(catalogue.SHARED_CODES_TABLE),
        (item for item in code_counts.items() if item[1] > 1),
    )


def test_rebuild_from_directory_tree_is_idempotent(
    spark, awkward_dir, warehouse, tmp_path
):
    initial_rows = rows(catalogue.build_catalogue(spark, awkward_dir, warehouse.root))
    tree_dir = write_file_tree(
        read_records(awkward_dir, "tree_files"), tmp_path / "_the tree+1%"
    )
    assert (
        rows(catalogue.build_catalogue(spark, "unused", warehouse.root, tree_dir))
        == initial_rows
    )


def test_empty_tree_overwrites_catalogue_only_with_allow_empty(
    spark, awkward_dir, empty_dir, warehouse
):
    initial_count = catalogue.build_catalogue(
        spark, awkward_dir, warehouse.root
    ).count()
    with pytest.raises(LoadRejectedError):
        catalogue.build_catalogue(spark, empty_dir, warehouse.root, allow_empty=False)
    assert warehouse.read(CATALOGUE.name).count() == initial_count > 0
    assert catalogue.build_catalogue(
        spark, empty_dir, warehouse.root, allow_empty=True
    ).isEmpty()


def test_invalid_duplicate_does_not_quarantine_valid_record(spark):
    content = "[core]\nlevel = language\niso639-3 = aaa\n"
    valid_path = "a/twin1234/md.ini"
    invalid_path = "b/twin1234/md.ini"
    files = [
        {"path": valid_path, "content": content + "name = A"},
        {"path": invalid_path, "content": content},
    ]
    validated_df = catalogue.validate_files(make_dataframe(spark, "tree_files", files))
    assert rows(validated_df.select("path", "reason")) == [
        (valid_path, None),
        (invalid_path, "name is missing"),
    ]


@pytest.mark.parametrize("folders_per_task", [10, 10_000])
def test_read_file_tree_preserves_paths_and_content(
    spark, awkward_dir, tmp_path, folders_per_task
):
    edge_case_file = {
        "path": "ä/[a]*{b}:c/md.ini/md.ini",
        "content": "\N{BYTE ORDER MARK}\r\n",
    }
    files = [*read_records(awkward_dir, "tree_files"), edge_case_file]
    expected = [
        file.values()
        for file in files
        if file["content"] and file["path"].split("/")[-1] == "md.ini"
    ]
    assert_rows_equal(
        read_file_tree(
            spark,
            "file:" + write_file_tree(files, tmp_path),
            "md.ini",
            folders_per_task,
        ),
        expected,
    )


def test_quarantines_non_utf8_file_and_ignores_symlink_loop(spark, tmp_path, warehouse):
    entry_dir = tmp_path / "tree" / "lati1234"
    entry_dir.mkdir(parents=True)
    # Synthetic content, deliberately not encoded as UTF-8.
    (entry_dir / "md.ini").write_bytes("[core]\nname = Alphá".encode("latin-1"))
    (entry_dir / "loop").symlink_to(entry_dir.parent)
    assert catalogue.build_catalogue(
        spark, "unused", warehouse.root, str(entry_dir.parent)
    ).isEmpty()
    quarantined_df = warehouse.read(catalogue.QUARANTINE_TABLE).select("path", "reason")
    assert rows(quarantined_df) == [("lati1234/md.ini", "malformed: not UTF-8")]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, warehouse):
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product('",\\\n\r #𝔸\t\x85', repeat=length)
    ]
    entries = [
        {
            "glottocode": name,
            "name": name,
            "countries": "",
            "macroareas": "NA",
            "latitude": 1e-7 / 3,
            "status": name,
        }
        for name in [*names, "nan", "NULL", "glottocode", "x" * 100_000]
    ]
    catalogue.catalogue_csv_handoff(
        spark, write_tables(tmp_path / "earlier", languages=entries[:5]), warehouse.root
    )
    data_dir = write_tables(tmp_path / "data", languages=entries)
    assert_rows_equal(
        catalogue.catalogue_csv_handoff(spark, data_dir, warehouse.root),
        make_dataframe(spark, "languages", entries),
    )
    exported_statuses = sorted(
        row["status"] for row in exported(warehouse, catalogue.EXPORT_PATH)
    )
    assert exported_statuses == sorted(entry["status"] for entry in entries)


def test_diff_reports_added_removed_and_changed_entries(spark, data_dir):
    old = {entry["glottocode"]: entry for entry in read_records(data_dir, "languages")}
    new = {
        entry["glottocode"]: entry
        for entry in brute_force.loaded(read_records(data_dir, "tree_files")).values()
    }
    expected = [
        (key, "added", "", None, new[key]["status"]) for key in new.keys() - old.keys()
    ]
    expected += [
        (key, "removed", "", old[key]["status"], None)
        for key in old.keys() - new.keys()
    ]
    for key in old.keys() & new.keys():
        if changed_columns := ",".join(
            column
            for column in CATALOGUE.columns
            if old[key][column] != new[key][column]
        ):
            expected.append(
                (
                    key,
                    "changed",
                    changed_columns,
                    old[key]["status"],
                    new[key]["status"],
                )
            )
    assert_rows_equal(catalogue.catalogue_diff(spark, data_dir), expected)


def test_diff_distinguishes_null_from_empty_and_compares_coordinates_numerically(spark):
    old = [{"glottocode": "a", "latitude": 0.0}, {"glottocode": "b", "status": ""}]
    new = [{"glottocode": "a", "latitude": -0.0}, {"glottocode": "b"}]
    (change,) = collect_dicts(
        catalogue.diff_catalogues(
            make_dataframe(spark, "languages", old),
            make_dataframe(spark, "languages", new),
        )
    )
    assert (change["glottocode"], change["changed_columns"]) == ("b", "status")
