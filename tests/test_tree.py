"""Test the metadata file jobs against a reference that parses each file with ``configparser``.

All documents, including the malformed ones, are synthetic test data.
"""

import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from langcensus.plans import tree
from tests import brute_force
from tests.awkward import generate_random_ini
from tests.support import assert_rows_equal, make_dataframe, rows, read_records


def expected_fields(documents):
    return [
        (path, section, key, *values)
        for path, document in documents.items()
        for section, fields in (document or {}).items()
        for key, values in fields.items()
    ]


def assert_read_like_configparser(spark, contents):
    files = [
        {"path": f"{index}/md.ini", "content": content}
        for index, content in enumerate(contents)
    ]
    documents = brute_force.documents(files)
    files_df = make_dataframe(spark, "tree_files", files)
    assert_rows_equal(
        tree.explode_fields(tree.parse_files(files_df)), expected_fields(documents)
    )
    assert_rows_equal(
        tree.extract_entries(files_df).select("path", "outcome"),
        [
            (path, brute_force.classify_document(document))
            for path, document in documents.items()
        ],
    )
    assert_rows_equal(
        tree.parse_entries(files_df)
        .where("error IS NULL")
        .select("path", *tree.SOURCE_KEYS),
        [
            (path, *brute_force.extract_columns(document).values())
            for path, document in documents.items()
            if document is not None
        ],
    )


def test_parser_matches_configparser_on_random_ini(spark):
    rng = random.Random(5)
    assert_read_like_configparser(
        spark, [generate_random_ini(rng) for _ in range(20_000)]
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("[]=:%()s#; \t\n\r\xa0\x85aB", max_size=30), min_size=40, max_size=40
    )
)
def test_parser_matches_configparser_on_arbitrary_text(spark, texts):
    assert_read_like_configparser(
        spark,
        [prefix + text for text in texts for prefix in ("", "[core]\n", "[s]\n a=")],
    )


def test_every_section_inherits_from_all_default_sections(spark):
    content = "[DEFAULT]\nlevel = language\n[core]\nname = %(code)s\n[DEFAULT]\ncode = aaa\niso639-3 = %(name)s\n[x]"
    assert_read_like_configparser(spark, [content, content + "\n[DEFAULT]\nCODE = bbb"])


def test_large_files_are_parsed_without_truncation(spark):
    many_lines = "[core]\nrefs =" + "\n\tbib:1" * 50_000 + "\nlevel = language"
    many_keys = (
        "[core]"
        + "".join(f"\nkey{index} = 5%% of %(last)s" for index in range(3_000))
        + "\nlast = x"
    )
    assert_read_like_configparser(
        spark, [many_lines, many_keys, "[core]\nname = a" + " " * 200_000 + "b"]
    )


def chain(depth, fan_out=1, end="end"):
    return (
        "".join(
            f"\nk{level} = " + f"%(k{level + 1})s" * fan_out for level in range(depth)
        )
        + f"\nk{depth} = {end}"
    )


def test_interpolation_depth_is_limited_to_ten(spark):
    chains = [
        chain(depth, end=end) for depth in (8, 9, 10, 30) for end in ("end", "5%%", "")
    ]
    assert_read_like_configparser(
        spark, [f"[core]\nname = %(k0)s{chain_text}" for chain_text in chains]
    )


def test_unused_references_are_not_interpolated(spark):
    language_ini = "[core]\nname = A\nlevel = language\niso639-3 = aaa"
    contents = {
        "doubling/md.ini": language_ini + chain(40, 2),
        "exploding/md.ini": language_ini + chain(9, 100),
    }
    files_df = make_dataframe(
        spark,
        "tree_files",
        [{"path": path, "content": content} for path, content in contents.items()],
    )
    assert (
        rows(tree.extract_entries(files_df).select("outcome")) == [("extracted",)] * 2
    )
    assert rows(
        tree.parse_files(files_df).selectExpr("path", "error", "array_size(fields)")
    ) == [
        ("doubling/md.ini", None, 44),
        ("exploding/md.ini", "references add over 100000000 characters", None),
    ]


@pytest.mark.parametrize(
    "content, reason",
    [
        ("\N{BYTE ORDER MARK}[core]", "text before the first section"),
        ("[core]\njust words", "line without key or separator"),
        ("[core]\n[core]", "repeated section"),
        ("[core]\nname = a\nNAME = b", "repeated key"),
    ],
)
def test_malformed_file_reports_parse_error(spark, content, reason):
    files_df = make_dataframe(
        spark, "tree_files", [{"path": "a/md.ini", "content": content}]
    )
    assert tree.parse_files(files_df).first()["error"] == reason


def test_fields_are_extracted_and_malformed_files_listed(spark, data_dir, warehouse):
    documents = brute_force.documents(read_records(data_dir, "tree_files"))
    assert_rows_equal(
        tree.extract_ini_fields(spark, data_dir, warehouse.root),
        expected_fields(documents),
    )
    errors_by_path = dict(rows(warehouse.read(tree.MALFORMED_FILES_TABLE)))
    assert set(errors_by_path) == {
        path for path, document in documents.items() if document is None
    }
    assert all(errors_by_path.values())


def test_every_file_has_an_outcome(spark, data_dir):
    files = read_records(data_dir, "tree_files")
    outcomes = {
        path: brute_force.classify_document(document)
        for path, document in brute_force.documents(files).items()
    }
    expected = [
        (file["path"], outcomes.get(file["path"], "other_file")) for file in files
    ]
    assert_rows_equal(tree.tree_file_outcomes(spark, data_dir), expected)


def entries_by_folder(data_dir, level):
    documents = brute_force.documents(read_records(data_dir, "tree_files"))
    entries = {
        tuple(path.split("/")[:-1]): brute_force.extract_columns(document or {})
        for path, document in documents.items()
    }
    return {
        folder: entry for folder, entry in entries.items() if entry["level"] == level
    }


def test_family_endangerment_counts_all_descendant_languages(spark, data_dir):
    languages = entries_by_folder(data_dir, "language")
    expected = []
    for folder, family in entries_by_folder(data_dir, "family").items():
        statuses = [
            entry["status"]
            for language_folder, entry in languages.items()
            if language_folder[: len(folder)] == folder
        ]
        endangered_count = sum(
            status not in (None, "not endangered") for status in statuses
        )
        exact_share = Decimal(endangered_count) / max(len(statuses), 1)
        share = (
            float(exact_share.quantize(Decimal(".001"), ROUND_HALF_UP))
            if statuses
            else None
        )
        expected.append(
            (
                "/".join(folder),
                family["name"],
                len(statuses),
                endangered_count,
                statuses.count("extinct"),
                share,
            )
        )
    assert_rows_equal(tree.family_endangerment(spark, data_dir), expected)


def test_dialects_inherit_from_nearest_ancestor_language(spark, data_dir):
    languages = entries_by_folder(data_dir, "language")
    expected = []
    for folder, dialect in entries_by_folder(data_dir, "dialect").items():
        depth = next(
            (
                distance
                for distance in range(1, len(folder) + 1)
                if folder[:-distance] in languages
            ),
            None,
        )
        ancestor = folder[:-depth] if depth else None
        language = languages.get(ancestor, {})
        inherited = (
            dialect[column] or language.get(column) or None
            for column in ("iso639_3", "status")
        )
        expected.append(
            (
                "/".join([*folder, "md.ini"]),
                ancestor[-1] if ancestor else None,
                depth,
                *inherited,
            )
        )
    assert_rows_equal(tree.inherit_dialect_codes(spark, data_dir), expected)


def test_distinctiveness_splits_family_weight_evenly_among_children(spark, data_dir):
    languages, families = (
        entries_by_folder(data_dir, level) for level in ("language", "family")
    )
    ancestors = {
        folder: [folder[:depth] for depth in range(len(folder))] for folder in languages
    }
    lineages = {
        folder: [*(prefix for prefix in prefixes if prefix in families), folder]
        for folder, prefixes in ancestors.items()
    }
    children = defaultdict(set)
    living_descendants = defaultdict(list)
    for folder, lineage in lineages.items():
        for family, child in pairwise(lineage):
            children[family].add(child)
            living_descendants[family] += [folder] * (
                languages[folder]["status"] != "extinct"
            )
    expected = [
        (
            "/".join([*folder, "md.ini"]),
            languages[folder]["status"],
            "/".join([*lineage[0], "md.ini"]),
            1 / math.prod(len(children[family]) for family in lineage[:-1]),
            sum(living_descendants[family] == [folder] for family in lineage[:-1]),
        )
        for folder, lineage in lineages.items()
    ]
    assert_rows_equal(tree.language_distinctiveness(spark, data_dir), expected)
