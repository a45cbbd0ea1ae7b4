"""Ordered window functions for skewed keys that may have too many rows for one task."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from langcensus.operators.joins import null_safe_isin
from langcensus.session import get_shuffle_partitions


@dataclass(frozen=True)
class Timelines:
    """Rows ordered by a numeric ``position`` that is unique within each ``key``.

    Each hot key is split into slices at quantiles of the position. A window function runs within
    each slice, and one summary row per slice carries the result across slice boundaries. Other
    keys have a single slice, so without hot keys this is an ordinary window.
    """

    rows: DataFrame
    key: str
    position: str
    hot: list[Any]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, position: str, hot_keys: list[Any]
    ) -> "Timelines":
        """Assign each row to a slice. ``hot_keys`` lists the keys to split, as returned by ``find_hot_keys``."""
        if not hot_keys:
            return cls(df.withColumn("slice", lit(0)), key, position, hot_keys)
        num_slices = max(get_shuffle_partitions(df.sparkSession), 2)
        discretizer = QuantileDiscretizer(
            numBuckets=num_slices,
            relativeError=0.1 / num_slices,
            inputCol=position,
            outputCol="slice",
        )
        bucketed = discretizer.fit(df.where(null_safe_isin(key, hot_keys))).transform(
            df
        )
        slice_id = when(
            null_safe_isin(key, hot_keys), col("slice").cast("int")
        ).otherwise(0)
        return cls(bucketed.withColumn("slice", slice_id), key, position, hot_keys)

    def where(self, condition: Column) -> "Timelines":
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, name: str, value: Column) -> "Timelines":
        """Add the previous row's ``value``, or null on a key's first row. ``value`` must not be null."""
        previous_slice_last = lag(max_by(value, self.position)).over(
            self._slices_in_order()
        )
        return self._add(name, lag(value), previous_slice_last, coalesce)

    def with_next(self, name: str, value: Column) -> "Timelines":
        """Add the next row's ``value``, or null on a key's last row. ``value`` must not be null."""
        next_slice_first = lead(min_by(value, self.position)).over(
            self._slices_in_order()
        )
        return self._add(name, lead(value), next_slice_first, coalesce)

    def with_row_number(self, name: str) -> "Timelines":
        """Add a 1-based row number within each key."""
        slice_offset = F.sum(count("*")).over(
            self._slices_in_order().rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._add(
            name,
            F.row_number(),
            slice_offset,
            lambda row_number, offset: row_number + zeroifnull(offset),
        )

    def _slices_in_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy("slice")

    def _add(
        self,
        name: str,
        window_expr: Column,
        cross_slice_expr: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "Timelines":
        slice_window = Window.partitionBy(self.key, "slice").orderBy(self.position)
        df = self.rows.withColumn(name, window_expr.over(slice_window))
        if self.hot:
            slices = self.rows.where(null_safe_isin(self.key, self.hot)).groupBy(
                self.key, "slice"
            )
            df = df.join(
                slices.agg(cross_slice_expr.alias("carried")),
                [self.key, "slice"],
                "left",
            )
            df = df.withColumn(name, combine(col(name), col("carried"))).drop("carried")
        return replace(self, rows=df)
