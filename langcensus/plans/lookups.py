"""Query the graph service for catalogue codes in batches of 200."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    max_by,
    replace,
    sha2,
    sort_array,
    timestamp_seconds,
)

from langcensus.functions.codes import is_valid_code
from langcensus.plans.codes import distinct_codes
from langcensus.session import pickle_module_by_value
from langcensus.sources.responses import (
    get_successful_requests,
    select_successful_responses,
    explode_bindings,
)
from langcensus.sources.service import (
    ATTEMPT_SCHEMA,
    RequestJournal,
    Lookup,
    RetryPolicy,
    build_attempt_batch,
)
from langcensus.sources.tables import read_table, read_tables
from langcensus.sources.warehouse import Warehouse

pickle_module_by_value(__name__)

BATCH_SIZE = 200
PLACEHOLDER = "{iso_values}"
ATTEMPTS_TABLE = "lookups/attempts"
FAILED_BATCHES_TABLE = "lookups/lost_batches"

# SPARQL query whose results feed the enrichment job. Selects the language entities matching the
# codes, with optional endangerment stage, script and family, all labelled in English.
ATTRIBUTE_QUERY = """
SELECT ?iso ?wd ?wdLabel ?egidsLabel ?writingSystemLabel ?familyLabel WHERE {
  VALUES ?iso { {iso_values} }
  ?wd wdt:P220 ?iso ; wdt:P31/wdt:P279* wd:Q34770 .
  OPTIONAL { ?wd wdt:P3823 ?egids }
  OPTIONAL { ?wd wdt:P282 ?writingSystem }
  OPTIONAL { ?wd wdt:P279 ?family }
  SERVICE wikibase:label { bd:serviceParam wikibase:language "en" }
}
"""

LookupService = Callable[[Lookup], tuple[int, str]]


def split_into_batches(
    codes: DataFrame, batch_size: int = BATCH_SIZE, template: str = PLACEHOLDER
) -> DataFrame:
    """Batch valid codes in ascending order; ``request`` is the template with ``{iso_values}`` substituted.

    The unpartitioned window is safe because there are at most 17,576 codes.
    """
    row_number = F.row_number().over(Window.orderBy("iso639_3"))
    batches = (
        codes.select("iso639_3", ceil(row_number / batch_size).alias("batch_no"))
        .groupBy("batch_no")
        .agg(
            count("*").alias("code_count"),
            sort_array(collect_list("iso639_3")).alias("codes"),
        )
        .withColumn(
            "iso_values", concat(lit('"'), array_join("codes", '" "'), lit('"'))
        )
    )
    return batches.withColumn(
        "request", replace(lit(template), lit(PLACEHOLDER), "iso_values")
    )


def look_up_codes(
    catalogue: DataFrame,
    service: LookupService,
    warehouse: Warehouse,
    template: str = ATTRIBUTE_QUERY,
    batch_size: int = BATCH_SIZE,
    policy: RetryPolicy = RetryPolicy(),
    connections: int = 4,
    edition: str = "first",
) -> DataFrame:
    """Query the service for all known codes and return each code's batch, attempt count and ``label``.

    Every attempt is stored in ``lookups/attempts``, which the enrichment job can read as its
    responses. A batch that exhausts its retries is recorded in ``lookups/lost_batches`` without failing
    the job. Rerunning the same ``edition`` only sends requests with no successful response yet; use a
    new edition to fetch fresh results. ``connections`` limits the number of concurrent requests.
    """
    batches = split_into_batches(
        distinct_codes(catalogue), batch_size, template
    ).select(
        "batch_no",
        "codes",
        "request",
        sha2(concat_ws("\n", "iso_values", "request"), 256).alias("digest"),
    )
    fetch_partition = partial(
        _fetch_batches, service, policy, f"{warehouse.root}/lookups/journal/{edition}"
    )
    attempts = batches.repartition(connections, "batch_no").mapInArrow(
        fetch_partition, f"batch_id bigint, codes array<string>, {ATTEMPT_SCHEMA}"
    )
    staged_attempts = warehouse.stage(
        ATTEMPTS_TABLE,
        attempts.withColumn("fetched_at", timestamp_seconds("fetched_at")),
    )
    attempts = warehouse.read_staged(staged_attempts)

    batch_results = attempts.groupBy("batch_id", "codes").agg(
        F.max("attempt").alias("attempts"), bool_or("answered").alias("answered")
    )
    staged_failures = warehouse.stage(
        FAILED_BATCHES_TABLE, batch_results.where("NOT answered").drop("answered")
    )
    warehouse.commit(replace=[staged_attempts, staged_failures])

    labels = (
        explode_bindings(select_successful_responses(attempts, policy))
        .where("wd_label != ''")
        .groupBy("batch_id", col("iso").alias("iso639_3"))
        .agg(max_by("wd_label", "pos").alias("label"))
    )
    code_results = batch_results.withColumn("iso639_3", explode("codes")).join(
        labels, ["batch_id", "iso639_3"], "left"
    )
    return code_results.select(
        "iso639_3", col("batch_id").alias("batch_no"), "attempts", "answered", "label"
    )


def _fetch_batches(
    service: LookupService,
    policy: RetryPolicy,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    journal = RequestJournal(folder, policy, _has_bindings)
    for row in (row for batch in batches for row in batch.to_pylist()):
        attempts = journal.ask(
            row["digest"],
            service,
            partial(Lookup, row["batch_no"], row["codes"], row["request"]),
        )
        yield build_attempt_batch(
            attempts, batch_id=row["batch_no"], codes=row["codes"]
        )


def _has_bindings(document: object) -> bool:
    match document:
        case {"results": {"bindings": list()}}:
            return True
    return False


def find_unanswered_codes(
    codes: DataFrame, responses: DataFrame, bindings: DataFrame
) -> DataFrame:
    """Return codes that are in no successful batch and have no flattened binding from another request.

    A code in a successful batch counts as complete even if the service returned no results for it.
    """
    requested_codes = get_successful_requests(responses).select(
        explode("codes").alias("iso639_3")
    )
    completed_codes = requested_codes.union(bindings.select("iso"))
    return codes.join(
        broadcast(completed_codes.where(is_valid_code("iso639_3")).distinct()),
        "iso639_3",
        "anti",
    )


def batch_requests(
    spark: SparkSession, data_dir: str, template: str | None = None
) -> DataFrame:
    """Split catalogue codes into batches of 200, adding the rendered ``request`` if a template is given."""
    codes = distinct_codes(read_table(spark, data_dir, "languages"))
    batches = split_into_batches(codes, template=template or PLACEHOLDER)
    return batches.drop("codes") if template else batches.drop("codes", "request")


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build follow-up batches for codes that were never requested or appear only in failed batches."""
    catalogue, *lookup_results = read_tables(
        spark, data_dir, "languages", "lookup_responses", "lookup_bindings"
    )
    return split_into_batches(
        find_unanswered_codes(distinct_codes(catalogue), *lookup_results)
    ).drop("codes", "request")
