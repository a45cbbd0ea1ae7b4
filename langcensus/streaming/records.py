"""Streaming jobs for the people-group feed: deduplicated records, speaker totals and daily intake metrics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from langcensus.functions.numbers import is_decimal
from langcensus.functions.times import utc_day
from langcensus.operators.exact_sums import truncated_total, explode_digit_groups
from langcensus.operators.lineage import checkpoint_with_metrics
from langcensus.plans.codes import with_known_flag, materialize_known_codes
from langcensus.plans.speakers import (
    to_partial_aggregates,
    finalize_speaker_totals,
    merge_partials_by_code,
)
from langcensus.schemas import INPUT_SCHEMAS, SPEAKERS, Table
from langcensus.sources.tables import build_pushdown_in_filter, range_partition_and_sort
from langcensus.sources.warehouse import Warehouse
from langcensus.streaming.feeds import (
    ROCKSDB_STATE_STORE_CONF,
    foreach_micro_batch,
    start,
    updated,
)

_RECORD_COLUMNS = dict(
    column.split() for column in INPUT_SCHEMAS["people_groups"].split(",")
)
_INTAKE_COUNT_COLUMNS = {
    "records": "bigint",
    "unmatched": "bigint",
    "bad_populations": "bigint",
}
_DIGIT_GROUP_COLUMNS = {"power": "bigint", "digits": "bigint"}

# Landed records are clustered by reporting day modulo this number of days.
_DAY_SLOTS = 16_384

LANDED_RECORDS = Table(
    name="landed_records",
    columns={**_RECORD_COLUMNS, "day_slot": "int"},
    key="record_id",
)
LIVE_SPEAKERS = Table(name="live_speakers", columns=SPEAKERS.columns, key="iso639_3")
SPEAKER_AGGREGATES = Table(
    name="tallies/speakers",
    columns={
        "iso639_3": "string",
        "name": "string",
        "records": "bigint",
        **_DIGIT_GROUP_COLUMNS,
    },
    key="iso639_3",
)
DAILY_INTAKE = Table(
    name="daily_intake",
    columns={"day": "date", **_INTAKE_COUNT_COLUMNS, "speakers": "bigint"},
    key="day",
)
INTAKE_AGGREGATES = Table(
    name="tallies/intake",
    columns={"day": "date", **_INTAKE_COUNT_COLUMNS, **_DIGIT_GROUP_COLUMNS},
    key="day",
)


def land_records(
    records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated records to ``landed_records``, no matter how far apart duplicates arrive.

    The query is stateless. Duplicates share a reporting day, so each micro-batch is anti-joined only with
    landed records from the same days. The table is clustered by day, so the scan can skip the rest.
    """
    warehouse.create(LANDED_RECORDS)
    writer = foreach_micro_batch(records, warehouse, partial(_ingest_batch, warehouse))
    return start(writer, warehouse, LANDED_RECORDS.name, interval)


def landed_records(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated records from all committed micro-batches."""
    return warehouse.read(LANDED_RECORDS.name).drop("day_slot")


def _ingest_batch(warehouse: Warehouse, delivery: DataFrame) -> None:
    def cluster_by_day(df: DataFrame) -> DataFrame:
        return range_partition_and_sort(df, "day_slot", "reported_at", "record_id")

    table_name = LANDED_RECORDS.name
    day_slot = pmod(unix_date(utc_day("reported_at")), lit(_DAY_SLOTS))
    batch_df = delivery.distinct().withColumn("day_slot", coalesce(day_slot, lit(-1)))
    batch_df, metrics = checkpoint_with_metrics(batch_df, slots=collect_set("day_slot"))
    existing_df = warehouse.read(table_name).where(
        build_pushdown_in_filter("day_slot", metrics["slots"])
    )
    new_df = batch_df.join(
        existing_df,
        [
            batch_df[column].eqNullSafe(existing_df[column])
            for column in _RECORD_COLUMNS
        ],
        "anti",
    )
    warehouse.commit(append=[warehouse.stage(table_name, cluster_by_day(new_df))])
    warehouse.merge_small_loads(table_name, arrange=cluster_by_day)


def track_speakers(
    records: DataFrame,
    catalogue: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_speakers`` as the speaker table for all records received so far.

    The state holds record counts per code and name, and digit-group sums per code and power. Counts only increase,
    so a code's most frequent name is either the stored one or one in the micro-batch; no others need to be read.
    """
    warehouse.create(LIVE_SPEAKERS)
    warehouse.create(SPEAKER_AGGREGATES)
    known_codes_df, _ = materialize_known_codes(catalogue)
    aggregates_df = merge_partials_by_code(
        to_partial_aggregates(records), known_codes_df
    )
    writer = foreach_micro_batch(
        aggregates_df, warehouse, partial(_update_speakers, warehouse)
    )
    return start(
        writer, warehouse, LIVE_SPEAKERS.name, interval, ROCKSDB_STATE_STORE_CONF
    )


def live_speakers(warehouse: Warehouse) -> DataFrame:
    """Return the speaker table as of the latest micro-batch."""
    return warehouse.read(LIVE_SPEAKERS.name)


def _update_speakers(warehouse: Warehouse, changed: DataFrame) -> None:
    """Upsert each code's latest sum per power and most frequent name (under a null power), then refresh the totals."""
    existing_df = warehouse.read(SPEAKER_AGGREGATES.name)
    combined_df = existing_df.withColumn("age", lit(1)).unionByName(
        changed.withColumn("age", lit(0))
    )
    precedence = struct(when(isnull("power"), -col("records")), "name", "age")
    aggregates = combined_df.where("power IS NOT NULL OR name IS NOT NULL").groupBy(
        "iso639_3", "power"
    )
    aggregates = aggregates.agg(
        min_by(struct(existing_df.columns), precedence).alias("row")
    ).select("row.*")
    staged_aggregates = warehouse.stage(SPEAKER_AGGREGATES.name, aggregates)
    staged_speakers = warehouse.stage(
        LIVE_SPEAKERS.name,
        finalize_speaker_totals(warehouse.read_staged(staged_aggregates)),
    )
    warehouse.commit(replace=[staged_aggregates, staged_speakers])


def track_intake(
    records: DataFrame,
    catalogue: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_intake``: record counts, data quality counts and speaker totals per UTC reporting day.

    Late-arriving records update their reporting day. Records without a timestamp are counted under a null day.
    """
    warehouse.create(DAILY_INTAKE)
    warehouse.create(INTAKE_AGGREGATES)
    known_codes_df, _ = materialize_known_codes(catalogue)
    is_known = col("known")
    is_first = col("is_first")
    aggregates_df = (
        explode_digit_groups(
            with_known_flag(records, known_codes_df), "population_pgac"
        )
        .groupBy(utc_day("reported_at").alias("day"), "power")
        .agg(
            count_if(is_first).alias("records"),
            count_if(is_first & ~is_known).alias("unmatched"),
            count_if(is_first & ~is_decimal("population_pgac")).alias(
                "bad_populations"
            ),
            F.sum(when(is_known, col("digits")).otherwise(0)).alias("digits"),
        )
    )
    writer = foreach_micro_batch(
        aggregates_df, warehouse, partial(_update_intake, warehouse)
    )
    return start(writer, warehouse, DAILY_INTAKE.name, interval)


def _update_intake(warehouse: Warehouse, changed: DataFrame) -> None:
    merged_df = updated(warehouse.read(INTAKE_AGGREGATES.name), changed, "day", "power")
    staged_aggregates = warehouse.stage(INTAKE_AGGREGATES.name, merged_df)
    count_exprs = (F.sum(column).alias(column) for column in _INTAKE_COUNT_COLUMNS)
    daily_df = (
        warehouse.read_staged(staged_aggregates)
        .groupBy("day")
        .agg(*count_exprs, truncated_total().alias("speakers"))
    )
    warehouse.commit(
        replace=[staged_aggregates, warehouse.stage(DAILY_INTAKE.name, daily_df)]
    )


def daily_intake(warehouse: Warehouse) -> DataFrame:
    """Return the daily intake metrics as of the latest micro-batch."""
    return warehouse.read(DAILY_INTAKE.name)
