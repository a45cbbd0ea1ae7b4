"""Reload a warehouse table only if every input row meets its constraints."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_sort, col, collect_list, count

from langcensus.functions.codes import normalise_entry_code
from langcensus.operators.constraints import broken_rules, orphans, repeated_values
from langcensus.operators.joins import lookup_join
from langcensus.operators.unions import labelled_union
from langcensus.schemas import Table
from langcensus.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadRejectedError(Exception):
    """A load failed validation and was not published. Any invalid rows are in the table ``refused/<table>``."""

    def __init__(self, table: str, offered_rows: int, bad_rows: int):
        reason = (
            f"{bad_rows} of {offered_rows} rows break a constraint"
            if bad_rows
            else "it has no rows"
        )
        super().__init__(f"the load of {table} was refused: {reason}")
        self.offered_rows = offered_rows
        self.bad_rows = bad_rows


def reload_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    parent_keys_df: DataFrame | None = None,
    allow_empty: bool = False,
    by_products: Mapping[str, DataFrame] | None = None,
    notes: Mapping[str, Any] | None = None,
    related_tables: Mapping[str, DataFrame] | None = None,
) -> int:
    """Overwrite a table, creating it if needed, and return the number of rows loaded.

    Rows are staged first and validated as written. Any null, oversized, duplicate or orphaned value
    that violates a constraint raises :class:`LoadRejectedError` and leaves the table and its dependants
    unchanged, as does an empty load unless ``allow_empty`` is set. Keys must exist in
    ``parent_keys_df``, which defaults to the codes of the parent table in the warehouse.

    Side outputs in ``by_products``, such as raw exports and quarantine tables, are published before
    validation, so they are available even if it fails. ``notes`` and ``related_tables`` are written
    in the same commit as the table.
    """
    warehouse.create(table)
    if parent_keys_df is None and table.refers_to:
        parent_keys_df = (
            warehouse.read(table.refers_to)
            .select(normalise_entry_code(table.key).alias(table.key))
            .distinct()
        )

    observation = Observation()
    typed_df = df.selectExpr(*table.casts)
    observed_df = typed_df.observe(observation, count(broken_rules(table)).alias("bad"))
    by_products = by_products or {}
    *staged_extras, staged_table = warehouse.stage_all(
        {**by_products, **(related_tables or {}), table.name: observed_df}
    )
    if by_products:
        warehouse.commit(replace=staged_extras[: len(by_products)])
    row_count = staged_table.row_count
    staged_df = warehouse.read_staged(staged_table)

    invalid_keys_df = _find_invalid_keys(staged_df, table.key, parent_keys_df)
    if observation.get["bad"] or invalid_keys_df.count():
        raise LoadRejectedError(
            table.name,
            row_count,
            _write_rejected_rows(warehouse, table, staged_df, invalid_keys_df),
        )
    if not row_count and not allow_empty:
        raise LoadRejectedError(table.name, 0, 0)
    warehouse.commit(
        replace=[*staged_extras[len(by_products) :], staged_table], notes=notes
    )
    log.info("loaded %d rows into %s/%s", row_count, warehouse.root, table.name)
    return row_count


def _find_invalid_keys(
    df: DataFrame, key: str, parent_keys_df: DataFrame | None
) -> DataFrame:
    violations = {f"{key} is repeated": repeated_values(df, key)}
    if parent_keys_df is not None:
        violations[f"{key} has no parent"] = orphans(df, parent_keys_df, key)
    return labelled_union("problem", violations).select(key, "problem")


def _write_rejected_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, invalid_keys_df: DataFrame
) -> int:
    violations_df = invalid_keys_df.groupBy(table.key).agg(
        array_sort(collect_list("problem")).alias("problems")
    )
    validated_df = lookup_join(df, violations_df, table.key, "left").select(
        *table.columns, broken_rules(table, col("problems")).alias("reason")
    )
    rejected_table_name = f"refused/{table.name}"
    warehouse.publish({rejected_table_name: validated_df.where("reason IS NOT NULL")})
    return warehouse.row_count(rejected_table_name)
