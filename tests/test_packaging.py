"""Test that task code can be unpickled on executors that cannot import the package."""

import subprocess
import sys

from pyspark import cloudpickle

from langcensus.functions import ini
from langcensus.operators import fuzzy, nearest
from langcensus.plans import crawling, lookups
from langcensus.sources import file_tree, http

TASK_CODE = [
    *[
        ini._parse_sections,
        ini._InterpolationResolver,
        fuzzy._hash_deletion_variants,
        nearest._search_tile,
    ],
    *[
        crawling._fetch_pages,
        crawling.PAGE_POLICY,
        lookups._fetch_batches,
        file_tree._scan_folder_batches,
    ],
    *[
        http.SparqlEndpoint("https://graph.invalid"),
        http.PagedEndpoint("https://groups.invalid"),
    ],
]


def test_task_code_unpickles_without_the_package():
    unpickle_script = "import pickle, sys; sys.modules['langcensus'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(TASK_CODE),
        check=True,
        timeout=60,
    )
