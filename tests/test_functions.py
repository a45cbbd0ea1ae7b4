import datetime
import sys

from pyspark.sql.functions import array, col, explode, expr, lit, sequence

from langcensus.functions import codes, geo, numbers, paths, text, times
from langcensus.sources.tables import create_local_dataframe
from tests.support import at


def evaluate(spark, expression, values, schema="value string"):
    """Evaluate the expression and return a dict mapping each input value to its result."""
    df = create_local_dataframe(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        schema,
    )
    return dict(zip(values, (row[0] for row in df.select(expression).collect())))


def assert_maps(spark, expression, expected, schema="value string"):
    assert evaluate(spark, expression, list(expected), schema) == expected


def test_whitespace_stripping_matches_python(spark):
    assert set(text.WHITE_SPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    padded = [
        f"{pad}{pad}a{pad}𝔸{pad}"
        for pad in text.WHITE_SPACE + "\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}\0à"
    ]
    assert_maps(
        spark,
        text.strip("value"),
        {value: value.strip() for value in [*padded, "", text.WHITE_SPACE]},
    )


def test_lines_to_list_preserves_order_and_duplicates(spark):
    assert_maps(
        spark,
        text.lines_to_list("value"),
        {"\nPG\n\n ID\xa0\nPG": "PG,ID,PG", " \n": "", None: ""},
    )


def test_labels_and_uris(spark):
    assert_maps(
        spark,
        text.last_segment("value"),
        {"http://x/Q1": "Q1", "Q1": "Q1", "http://x/": "", None: None},
    )
    assert_maps(
        spark,
        text.resolved_label("value"),
        {"Latin": "Latin", "Http": "Http", "httpish": None, "": None},
    )


def test_valid_code_is_exactly_three_lowercase_ascii_letters(spark):
    invalid = ["aaa\n", "AAA", "aa", "aaaa", "äaa", " aaa", ""]
    assert_maps(
        spark,
        codes.is_valid_code("value"),
        {"aaa": True, "nan": True} | dict.fromkeys(invalid, False),
    )
    assert_maps(
        spark, codes.normalise_record_code("value"), {"\tAAA\xa0": "aaa", None: None}
    )


def test_extracts_path_components(spark):
    assert_maps(
        spark, paths.folder_name("value"), {"a/b c/md.ini": "b c", "md.ini": None}
    )
    assert_maps(
        spark, paths.folder_path("value"), {"a/b c/md.ini": "a/b c", "md.ini": ""}
    )
    assert_maps(
        spark,
        paths.ancestor_folders("value"),
        {"a/ä/c/md.ini": ["a/ä", "a", ""], "md.ini": []},
    )


def test_numeric_checks_accept_only_decimal_strings(spark):
    valid = [
        "1",
        " -2.5 ",
        "+40",
        "1e3",
        "2.5E-2",
        ".5",
        "5.",
        "9223372036854775807.999",
    ]
    invalid = [None, "", "1,200", "12d", "NaN", "Infinity", "\t1", "1\n"]
    assert_maps(
        spark,
        numbers.is_decimal("value"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    assert_maps(
        spark,
        numbers.is_negative("value"),
        {"-1e-999": True, " -.01": True, "-0.0e5": False, "-1x": False},
    )


def test_ratios_round_half_up_and_percentages_round_half_even(spark):
    pairs_df = spark.range(1, 801).select(
        col("id").alias("b"), explode(sequence(lit(0), "id")).alias("a")
    )
    assert pairs_df.where(
        numbers.rounded_ratio("a", "b") != expr("((2000 * a + b) div (2 * b)) / 1000")
    ).isEmpty()
    assert_maps(
        spark,
        numbers.rounded_ratio("a", "b"),
        {(201, 400): 0.503, (0, 0): None},
        "a long, b long",
    )
    assert_maps(
        spark,
        numbers.rounded_percent("a", "b"),
        {(1, 16): 6.2, (3, 16): 18.8, (0, 0): None},
        "a long, b long",
    )


def test_grid_cells_at_coordinate_boundaries(spark):
    expected = {
        (-0.5, -0.5): [-1, -1],
        (90.0, 180.0): [89, -180],
        (-90.0, -180.0): [-90, -180],
        (0.0, 179.9): [0, 179],
    }
    assert_maps(
        spark, array(geo.grid_cell()), expected, "latitude double, longitude double"
    )


def test_timestamps_convert_to_utc_dates(spark):
    timestamps = [
        at("2024-12-31 23:59:59.999999"),
        at("2025-01-01"),
        at("1969-12-31 23:59:59.5"),
    ]
    expected = {
        timestamp: datetime.date(*timestamp.timetuple()[:3]) for timestamp in timestamps
    }
    assert_maps(spark, times.utc_day("value"), expected, "value timestamp")
