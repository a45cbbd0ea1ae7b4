"""Parse and audit stored responses from the graph service.

A batch's successful response is the earliest of its first three attempts that returned status 200
and a JSON body whose ``results.bindings`` is an array.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from langcensus.functions.columns import record, expand_struct
from langcensus.functions.json_text import parse_json_permissive, parse_json
from langcensus.functions.text import last_segment, empty_if_null
from langcensus.sources.service import HTTP_OK, RetryPolicy
from langcensus.sources.tables import read_table, spread

# Map SPARQL binding variables to output column names.
VARIABLES = {
    "iso": "iso",
    "wd": "wd",
    "wdLabel": "wd_label",
    "egidsLabel": "egids_label",
    "writingSystemLabel": "writing_system_label",
    "familyLabel": "family_label",
}


def select_successful_responses(
    responses_df: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the ``bindings`` of the first successful response per ``batch_id``, or null if there is none."""
    attempts_df = _with_bindings(responses_df, list(VARIABLES), policy)
    return attempts_df.groupBy("batch_id").agg(
        min_by("bindings", _successful_attempt()).alias("bindings")
    )


def get_successful_requests(
    responses_df: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the ``codes`` requested by each batch's first successful attempt, omitting failed batches."""
    successful_df = _with_bindings(responses_df, ["iso"], policy).where(
        "bindings IS NOT NULL"
    )
    return successful_df.groupBy("batch_id").agg(
        min_by("codes", "attempt").alias("codes")
    )


def explode_bindings(responses_df: DataFrame) -> DataFrame:
    """Return one row per binding, with its ``pos`` in the response. Unbound variables become ``''``."""
    bindings_df = responses_df.select(
        "batch_id", posexplode("bindings").alias("pos", "binding")
    )
    iso, wd, *labels = (
        empty_if_null(f"binding.{variable}.value").alias(name)
        for variable, name in VARIABLES.items()
    )
    return bindings_df.select(
        "batch_id", "pos", iso, wd, last_segment(wd).alias("wd_qid"), *labels
    )


def audit_retries(
    responses_df: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each batch's first successful attempt, prior failure count, total backoff and missing code count."""
    attempt = col("attempt")
    successful_attempt = col("answered_attempt")
    attempt_info = when(
        attempt.between(1, policy.attempts),
        record(attempt=attempt, wait=_wait_seconds(policy)),
    )
    batches_df = (
        _with_bindings(responses_df, ["iso"], policy)
        .groupBy("batch_id")
        .agg(
            F.min(_successful_attempt()).alias("answered_attempt"),
            collect_set(attempt_info).alias("attempts"),
            array_distinct(array_compact(min_by("codes", "attempt"))).alias("asked"),
            coalesce(
                min_by("bindings.iso.value", _successful_attempt()), array()
            ).alias("returned"),
        )
    )
    failures = F.filter(
        "attempts",
        lambda x: successful_attempt.isNull() | (x["attempt"] < successful_attempt),
    )
    total_backoff = aggregate(
        failures, lit(0.0), lambda acc, failure: acc + failure["wait"]
    )
    return batches_df.select(
        "batch_id",
        successful_attempt,
        size(failures).cast("bigint").alias("failed_attempts"),
        total_backoff.cast("bigint").alias("wait_seconds"),
        size("asked").cast("bigint").alias("codes_asked"),
        size(array_except("asked", "returned")).cast("bigint").alias("codes_missing"),
    )


def _with_bindings(
    responses_df: DataFrame, variables: list[str], policy: RetryPolicy
) -> DataFrame:
    """Replace each body with its parsed ``bindings``, null unless the attempt succeeded within the retry limit."""
    binding_fields = ", ".join(
        f"{variable}: struct<value: string>" for variable in variables
    )
    schema = f"struct<results: struct<bindings: array<struct<{binding_fields}>>>>"
    parsed_body = coalesce(
        parse_json("body", schema), parse_json_permissive("body", schema)
    )
    is_eligible = (col("http_status") == HTTP_OK) & col("attempt").between(
        1, policy.attempts
    )
    bindings = record(bindings=when(is_eligible, parsed_body["results"]["bindings"]))
    return spread(responses_df).select("*", expand_struct(bindings)).drop("body")


def _successful_attempt() -> Column:
    return when(isnotnull("bindings"), col("attempt"))


def _wait_seconds(policy: RetryPolicy) -> Column:
    is_throttled = col("http_status").isin(*policy.throttle_statuses)
    return when(is_throttled, policy.throttled_wait(col("attempt"))).otherwise(
        policy.error_wait
    )


def flatten_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful graph service responses into one row per binding."""
    return explode_bindings(
        select_successful_responses(read_table(spark, data_dir, "lookup_responses"))
    )


def lookup_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lookup batch's failed attempts, total backoff time and number of codes with no data."""
    return audit_retries(read_table(spark, data_dir, "lookup_responses"))
