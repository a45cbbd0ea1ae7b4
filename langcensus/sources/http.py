"""HTTP clients for the graph and people-group services. The caller supplies URLs and any API keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlencode
from urllib.request import Request, urlopen

from langcensus import __version__
from langcensus.session import pickle_module_by_value
from langcensus.sources.pages import RECORD_FIELDS
from langcensus.sources.service import Lookup, PageRequest

pickle_module_by_value(__name__)

USER_AGENT = f"langcensus/{__version__}"


@dataclass(frozen=True)
class SparqlEndpoint:
    """A client for ``look_up_codes`` that sends each request as a SPARQL query."""

    url: str
    timeout_seconds: float = 120

    def __call__(self, lookup: Lookup) -> tuple[int, str]:
        return _get(
            self.url,
            {"query": lookup.request},
            "application/sparql-results+json",
            self.timeout_seconds,
        )


@dataclass(frozen=True)
class PagedEndpoint:
    """A client for ``crawl_listings``. A listing is a query string of filters, or ``''`` for all records."""

    url: str
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def __call__(self, request: PageRequest) -> tuple[int, str]:
        page_params = {
            "page": request.page,
            "limit": request.size,
            "fields": ",".join(RECORD_FIELDS),
        }
        query = {**self.parameters, **dict(parse_qsl(request.listing)), **page_params}
        return _get(self.url, query, "application/json", self.timeout_seconds)


def _get(
    url: str, query: Mapping[str, object], media_type: str, timeout_seconds: float
) -> tuple[int, str]:
    request = Request(
        f"{url}?{urlencode(query)}",
        headers={"Accept": media_type, "User-Agent": USER_AGENT},
    )
    try:
        response = urlopen(request, timeout=timeout_seconds)
    except HTTPError as exc:
        response = exc
    with response:
        return response.status, response.read().decode(errors="replace")
