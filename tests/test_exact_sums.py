"""Tests comparing batch and streaming speaker totals with exact rational arithmetic."""

import itertools
import random
from fractions import Fraction

from langcensus.plans import demography, speakers
from langcensus.sources.tables import read_table
from langcensus.streaming import records
from langcensus.streaming.feeds import read_feed
from tests.support import rows, read_records, write_tables
from tests.test_streams import write_feed_file

HUGE = "1e999999999999"
MANUAL_CASES = [
    (["0.9999999999999999999"], 0),
    (["1", "-1e-20"], 0),
    (["1e19", "-1e19", "5"], 5),
    (["9e18", "-9e18", "9e18", "-9e18", "7"], 7),
    (["1.6", " +1.6 ", "junk"], 3),
    (["0.1"] * 10, 1),
    (["-1.6", "-1.3"], -2),
    (["-3", "1e-999999999999"], -2),
    ([HUGE, f"-{HUGE}", "0e" + "9" * 30, "5.", ".5", "2.5E-1", "0000000000004"], 9),
    (["1e60", "-" + "9" * 60], 1),
    (["9223372036854775807.999"], 2**63 - 1),
    (["-9223372036854775808.999"], -(2**63)),
    ([None, "", "1,200", "12d", "NaN", "Infinity", "\t1", "1\n"], 0),
    (["9223372036854775807", "1"], None),
    (["9e18", "9e18"], None),
    (["1e30", "5"], None),
    ([HUGE], None),
]


def random_cases():
    rng = random.Random(1)
    for _ in range(300):
        terms = [
            f"{rng.choice('+-')}{rng.randrange(10 ** rng.randrange(1, 14))}.{rng.randrange(10**20)}"
            f"e{rng.randrange(-30, 12)}"
            for _ in range(rng.randrange(1, 6))
        ]
        terms += [
            term.translate(str.maketrans("+-", "-+"))[0] + term[1:]
            for term in terms[: rng.randrange(4)]
        ]
        total = int(sum(map(Fraction, terms)))
        yield terms, total if -(2**63) <= total < 2**63 else None


CASES = dict(
    zip(
        map("".join, itertools.product("abcdefg", repeat=3)),
        [*MANUAL_CASES, *random_cases()],
    )
)
EXPECTED = rows((code, "X", total) for code, (_, total) in CASES.items())


def write_cases(data_dir):
    groups = [
        {
            "rol3": code,
            "primary_language_name": "XY"[index % 2],
            "population_pgac": term,
        }
        for code, (terms, _) in CASES.items()
        for index, term in enumerate(terms)
    ]
    return write_tables(
        data_dir, people_groups=groups, languages=[{"iso639_3": code} for code in CASES]
    )


def test_totals_are_exact_and_int64_overflows_are_reported(
    spark, tmp_path, warehouse, caplog
):
    data_dir = write_cases(tmp_path / "data")
    overflow_codes = [code for code, _, total in EXPECTED if total is None]
    assert (
        rows(speakers.aggregate_speakers(spark, data_dir, warehouse.root)) == EXPECTED
    )
    overflow_rows = rows(warehouse.read(speakers.OVERFLOWED_TOTALS_TABLE))
    assert overflow_rows == [
        (code, "X", None, speakers.OVERFLOW_REASON) for code in overflow_codes
    ]
    demography.speaker_concentration(spark, data_dir)
    assert ", ".join(overflow_codes) in caplog.text


def test_streaming_totals_match_batch(spark, tmp_path, warehouse):
    data_dir = write_cases(tmp_path / "data")
    feed_dir = tmp_path / "feed"
    for part in range(2):
        write_feed_file(
            feed_dir, "people_groups", read_records(data_dir, "people_groups")[part::2]
        )
    stream_df = read_feed(spark, str(feed_dir), "people_groups", 1)
    catalogue_df = read_table(spark, data_dir, "languages")
    records.track_speakers(stream_df, catalogue_df, warehouse).awaitTermination()
    assert rows(records.live_speakers(warehouse)) == EXPECTED
