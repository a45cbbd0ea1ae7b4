"""Tests comparing strict JSON parsing with Python's parser. Bodies are synthetic; most are deliberately corrupted."""

import random

import pytest

from langcensus.plans.crawling import _is_page
from langcensus.plans.lookups import _has_bindings
from langcensus.sources import pages, responses
from langcensus.sources.service import load_json
from tests.support import make_dataframe, rows

INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"closed":true} junk',
    '],"x":[]}} junk',
    ']},"value":{"k":[[]',
    ']},"other":{"k":[[]',
    ",[]",
    " []",
    ",",
]


def generate_corrupted_bodies(body):
    rng = random.Random(0)
    fragments = [
        *"[]{}\",:'\\ \n\x0b01.e-",
        "null",
        "NaN",
        "[]",
        "{}",
        "//",
        *INJECTION_SUFFIXES,
    ]
    yield from [
        body,
        f" {body}\n",
        "",
        "null",
        None,
        *(body + suffix for suffix in INJECTION_SUFFIXES),
    ]
    for _ in range(3000):
        mutated = body
        for _ in range(rng.randrange(1, 3)):
            offset = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:offset]
                + rng.choice(["", *fragments])
                + mutated[offset + rng.randrange(3) :]
            )
        yield mutated


@pytest.mark.parametrize(
    "find_stops",
    [
        lambda pages_df: pages.find_stops(pages.summarise_pages(pages_df)),
        lambda pages_df: pages.unpack_crawls(pages_df)[1],
    ],
    ids=["counting", "unpacking"],
)
def test_page_is_accepted_iff_body_is_array_of_objects(spark, find_stops):
    bodies = list(generate_corrupted_bodies('[{"ROL3":"aaa","PopulationPGAC":1.5},{}]'))
    records = [
        {"crawl_id": crawl_id, "page": 1, "http_status": 200, "body": body}
        for crawl_id, body in enumerate(bodies)
    ]
    outcomes = {
        bodies[crawl_id]: outcome
        for crawl_id, outcome, _ in rows(
            find_stops(make_dataframe(spark, "group_pages", records))
        )
    }
    assert outcomes == {
        body: "complete" if _is_page(load_json(body)) else "bad_body" for body in bodies
    }


def test_response_is_accepted_iff_body_has_bindings_array(spark):
    bodies = list(
        generate_corrupted_bodies('{"results":{"bindings":[{"iso":{"value":"aaa"}}]}}')
    )
    records = [
        {"batch_id": batch_id, "attempt": 1, "http_status": 200, "body": body}
        for batch_id, body in enumerate(bodies)
    ]
    response_rows = rows(
        responses.select_successful_responses(
            make_dataframe(spark, "lookup_responses", records)
        )
    )
    accepted = {
        bodies[batch_id]: bindings is not None for batch_id, bindings in response_rows
    }
    assert accepted == {body: _has_bindings(load_json(body)) for body in bodies}
