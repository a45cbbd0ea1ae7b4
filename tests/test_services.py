"""Test service calls using fakes with no network access. All responses and API keys are synthetic."""

import io
import json
import uuid
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from langcensus.plans import crawling, lookups
from langcensus.plans.enrichment import load_enrichment
from langcensus.plans.speakers import load_speakers
from langcensus.sources import http
from langcensus.sources.service import RequestJournal, Lookup, PageRequest, RetryPolicy
from langcensus.sources.tables import create_local_dataframe
from tests.support import make_dataframe, rows, write_tables

CATALOGUE = [{"iso639_3": letter * 3} for letter in "gfedcbaa"]


def make_no_wait_policy():
    return RetryPolicy(sleep=lambda seconds: None)


def make_fake_graph_service(log_dir, refused=(), crash_at=None):
    """Build a fake service that returns each code uppercased as its label and writes one file per call to ``log_dir``."""
    log_dir.mkdir()

    def fake_service(lookup):
        if lookup.batch_no == crash_at:
            raise SystemExit("the executor is lost")
        Path(log_dir, f"{lookup.batch_no} {uuid.uuid4()}").write_text(lookup.request)
        bindings = [
            {"iso": {"value": code}, "wdLabel": {"value": code.upper()}}
            for code in lookup.codes
        ]
        return (
            (429, "later")
            if lookup.batch_no in refused
            else (200, json.dumps({"results": {"bindings": bindings}}))
        )

    return fake_service


def read_logged_calls(log_dir):
    return sorted(int(file.name.split()[0]) for file in log_dir.iterdir())


@pytest.mark.parametrize(
    "replies, waits",
    [
        ([(200, "[]")], [2]),
        ([(429, ""), (500, "[]"), (200, "[]")], [10, 15, 2]),
        ([(429, "")] * 3, [10, 15, 20, 2]),
        ([None, (200, "[NaN]"), (503, "")], [5, 5, 5, 2]),
    ],
)
def test_default_retry_policy_delays(tmp_path, replies, waits):
    def fake_service(attempt):
        if replies[attempt - 1] is None:
            raise TimeoutError
        return replies[attempt - 1]

    sleep_calls = []
    journal = RequestJournal(
        str(tmp_path),
        RetryPolicy(sleep=sleep_calls.append),
        lambda document: isinstance(document, list),
    )
    attempts = journal.ask("name", fake_service, int)
    assert sleep_calls == waits
    assert [(attempt.http_status, attempt.body) for attempt in attempts] == [
        response or (None, None) for response in replies
    ]


def test_batch_requests_render_custom_template(spark, tmp_path):
    data_dir = write_tables(tmp_path, languages=CATALOGUE[-3:])
    batches_df = lookups.batch_requests(spark, data_dir, "{ {iso_values} } 100% $1")
    assert rows(batches_df) == [(1, 2, '"aaa" "bbb"', '{ "aaa" "bbb" } 100% $1')]


def test_records_failed_batches_and_retries_only_those_on_rerun(
    spark, tmp_path, warehouse
):
    def run_lookups(run_name, **service_options):
        service = make_fake_graph_service(tmp_path / run_name, **service_options)
        return rows(
            lookups.look_up_codes(
                catalogue_df,
                service,
                warehouse,
                batch_size=3,
                policy=make_no_wait_policy(),
            )
        )

    catalogue_df = make_dataframe(spark, "languages", CATALOGUE)
    assert run_lookups("first", refused=[2])[2:4] == [
        ("ccc", 1, 1, True, "CCC"),
        ("ddd", 2, 3, False, None),
    ]
    assert read_logged_calls(tmp_path / "first") == [1, 2, 2, 2, 3]
    assert 'VALUES ?iso { "ggg" }' in next((tmp_path / "first").glob("3 *")).read_text()
    assert rows(warehouse.read(lookups.FAILED_BATCHES_TABLE)) == [
        (2, ["ddd", "eee", "fff"], 3)
    ]
    failed_attempts_df = (
        warehouse.read(lookups.ATTEMPTS_TABLE)
        .where("batch_id = 2")
        .select("http_status", "body")
    )
    assert rows(failed_attempts_df) == [(429, "later")] * 3

    assert all(succeeded for *_, succeeded, _ in run_lookups("second"))
    assert read_logged_calls(tmp_path / "second") == [2]
    assert (
        load_enrichment(
            warehouse.read(lookups.ATTEMPTS_TABLE), catalogue_df, warehouse
        ).count()
        == 7
    )


def test_responses_persist_across_task_failure(spark, tmp_path, warehouse):
    def run_lookups(run_name, edition="first", **service_options):
        service = make_fake_graph_service(tmp_path / run_name, **service_options)
        catalogue_df = make_dataframe(spark, "languages", CATALOGUE)
        options = {
            "batch_size": 2,
            "policy": make_no_wait_policy(),
            "connections": 1,
            "edition": edition,
        }
        lookups.look_up_codes(catalogue_df, service, warehouse, **options)

    with pytest.raises(Exception, match="the executor is lost"):
        run_lookups("stopped", crash_at=3)
    run_lookups("continued")
    calls_before_crash = read_logged_calls(tmp_path / "stopped")
    calls_after_resume = read_logged_calls(tmp_path / "continued")
    assert calls_before_crash and sorted(calls_before_crash + calls_after_resume) == [
        1,
        2,
        3,
        4,
    ]
    run_lookups("fresh", edition="second")
    assert read_logged_calls(tmp_path / "fresh") == [1, 2, 3, 4]


def test_crawl_paginates_to_last_page_without_refetching(spark, warehouse):
    def fake_service(request):
        code, total_records = request.listing.split()
        if (
            code == "ddd"
            and request.page == 2
            or request.page == 5
            and request.attempt == 1
        ):
            return 502, "<html>"
        page_record_count = min(
            100, max(0, int(total_records) - 100 * (request.page - 1))
        )
        return 200, json.dumps(
            [{"ROL3": code, "PopulationPGAC": 1}] * page_record_count
        )

    listings = ["aaa 1737", "bbb 400", "ccc 0", "ddd 900"]
    listings_df = create_local_dataframe(
        spark, list(enumerate(listings)), "crawl_id long, listing string"
    )
    pages = rows(
        crawling.crawl_listings(
            listings_df, fake_service, warehouse, policy=make_no_wait_policy()
        ).drop("body")
    )
    assert len(pages) == 18 + 5 + 1 + 2
    assert [page for page in pages if page[-1] != "full"] == [
        (0, 18, 1, 200, 37, "last"),
        (1, 5, 2, 200, 0, "last"),
        (2, 1, 1, 200, 0, "last"),
        (3, 2, 3, 502, None, "failed"),
    ]
    assert rows(warehouse.read(crawling.FAILED_CRAWLS_TABLE)) == [(3, 2, "status 502")]
    resumed_df = crawling.crawl_listings(
        listings_df,
        lambda request: (200, "[]"),
        warehouse,
        policy=make_no_wait_policy(),
    )
    assert rows(resumed_df.drop("body")) == pages
    speakers_df = load_speakers(
        warehouse.read(crawling.FETCHED_PAGES_TABLE),
        make_dataframe(spark, "languages", CATALOGUE),
        warehouse,
    )
    assert rows(speakers_df) == [("aaa", None, 1737), ("bbb", None, 400)]


def test_http_endpoints_send_query_params_and_return_error_responses(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((parse_qs(urlsplit(request.full_url).query), timeout))
        if len(sent_requests) == 1:
            raise HTTPError(request.full_url, 429, "", {}, io.BytesIO(b"later"))
        return addinfourl(io.BytesIO('["ä"]'.encode()), {}, request.full_url, 200)

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http.SparqlEndpoint("https://graph.invalid")(
        Lookup(1, [], "ASK { }", 1)
    ) == (429, "later")
    groups_endpoint = http.PagedEndpoint("https://groups.invalid", {"key": "a&b"})
    assert groups_endpoint(PageRequest("region=7", 3, 1, 100)) == (200, '["ä"]')
    assert sent_requests[0] == ({"query": ["ASK { }"]}, 120)
    assert (
        sent_requests[1][0].items()
        >= {"key": ["a&b"], "region": ["7"], "page": ["3"], "limit": ["100"]}.items()
    )
