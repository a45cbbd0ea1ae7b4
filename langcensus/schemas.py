"""Input table schemas and definitions of the output tables published by the jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

INT32_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class Table:
    """A published table and the constraints that a load must meet.

    ``refers_to`` names the parent table of a foreign key: every ``key`` must be one of the parent's
    language codes, and reloading the parent truncates this table.
    """

    name: str
    columns: Mapping[str, str]
    key: str
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    value_range: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    refers_to: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast the columns to their declared types."""
        return [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]

    def without_limits(self) -> "Table":
        """Return a copy that enforces only the primary key and foreign key constraints."""
        return replace(self, required=(self.key,), max_length={}, value_range={})


CATALOGUE = Table(
    name="catalogue",
    columns={
        "glottocode": "string",
        "name": "string",
        "level": "string",
        "countries": "string",
        "macroareas": "string",
        "latitude": "double",
        "longitude": "double",
        "iso639_3": "string",
        "status": "string",
    },
    key="glottocode",
    required=("glottocode", "iso639_3", "name", "level"),
    max_length={
        "glottocode": 8,
        "iso639_3": 3,
        "name": 100,
        "level": 10,
        "countries": 150,
        "macroareas": 50,
        "status": 20,
    },
)

SPEAKERS = Table(
    name="speakers",
    columns={
        "iso639_3": "string",
        "language_name": "string",
        "speaker_count": "bigint",
    },
    key="iso639_3",
    required=("iso639_3",),
    max_length={"iso639_3": 3},
    refers_to=CATALOGUE.name,
)

SPEAKERS_32_BIT = replace(
    SPEAKERS,
    columns={**SPEAKERS.columns, "speaker_count": "int"},
    required=("iso639_3", "speaker_count"),
    value_range={"speaker_count": INT32_RANGE},
    refers_to=None,
)

ENRICHMENT = Table(
    name="enrichment",
    columns={
        "iso639_3": "string",
        "wd_qid": "string",
        "wd_label": "string",
        "egids_status": "string",
        "writing_systems": "string",
        "language_family": "string",
    },
    key="iso639_3",
    required=("iso639_3",),
    max_length={
        "iso639_3": 3,
        "wd_qid": 20,
        "wd_label": 200,
        "egids_status": 100,
        "writing_systems": 500,
        "language_family": 200,
    },
    refers_to=CATALOGUE.name,
)

INPUT_SCHEMAS = {
    "tree_files": "path string, content string",
    "languages": CATALOGUE.schema,
    "language_revisions": f"revision_id bigint, revised_at timestamp, deleted boolean, {CATALOGUE.schema}",
    "group_pages": "crawl_id bigint, page int, http_status int, body string, fetched_at timestamp",
    "people_groups": (
        "record_id bigint, rol3 string, primary_language_name string, population_pgac string, "
        "reported_at timestamp"
    ),
    "lookup_responses": (
        "batch_id bigint, attempt int, codes array<string>, http_status int, body string, "
        "fetched_at timestamp"
    ),
    "lookup_bindings": (
        "batch_id bigint, pos int, iso string, wd string, wd_label string, egids_label string, "
        "writing_system_label string, family_label string"
    ),
    "graph_triples": "s string, p string, o string",
    "entity_labels": "entity string, lang string, label string",
    "listings": (
        "crawl_id bigint, listing array<string>, faults array<struct<page: int, http_status: int, body: string>>"
    ),
}
