"""Column statistics from mergeable sketches, so that new data is added without reading old data again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct counts are within 5 % and exact for few values; quantiles are within 1 % of rank.
DISTINCT_BITS, QUANTILE_ITEMS = 14, 1000
NUMBERS = (T.IntegerType, T.LongType, T.DoubleType)


def _sketch(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    number = column.cast("double") if isinstance(field.dataType, NUMBERS) else F.lit(None).cast("double")
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count_if(column.isNull()).alias("null_count"),
        F.hll_sketch_agg(column.cast("string"), F.lit(DISTINCT_BITS)).alias("distinct"), F.count(number).alias("numbers"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        F.kll_sketch_agg_double(number, F.lit(QUANTILE_ITEMS)).alias("quantiles"))


def column_sketches(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column with its sketches, from one scan; those of several parts can be merged."""
    return df.agg(F.array(*map(_sketch, df.schema)).alias("x")).select(F.lit(table_name).alias("table_name"), F.inline("x"))


def merged_statistics(sketches: DataFrame) -> DataFrame:
    """Statistics of whole tables from the sketches of their parts.

    ``min_value``, ``max_value``, ``p50`` and ``p95`` are NULL for columns that hold no numbers.
    """
    merged = sketches.groupBy("table_name", "column_name").agg(
        F.sum("null_count").alias("null_count"), F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.sum("numbers").alias("numbers"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"))
    at = [F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(share))).alias(name)
          for name, share in (("p50", 0.5), ("p95", 0.95))]
    return merged.select("table_name", "column_name", "null_count", "approx_distinct", "min_value", "max_value", *at)
