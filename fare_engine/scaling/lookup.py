"""Join a large, possibly skewed table with a derived lookup table whose size isn't known in advance."""

import copy
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from fare_engine.functions.cells import named
from fare_engine.scaling.materialize import checkpoint, checkpoint_and_measure

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_TASK = 1_000_000
# Only the most frequent keys are salted. Any other key has under 1/100,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000
_BYTES_PER_ROW, _BYTES_PER_FIELD = 24, 8


class Lookup:
    """A checkpointed lookup table, joined on ``keys`` with a strategy chosen by its estimated size.

    It is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are
    shuffled and the hot keys salted. Without the estimate, Spark learns the size of an aggregate only after it
    starts shuffling the large side. ``aggregates`` are computed in the same pass and stored in ``measures``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], **aggregates: Column):
        self.keys = list(keys)
        self.rows, self.measures = checkpoint_and_measure(
            rows, _bytes=F.sum(_estimate_row_bytes(rows)), **aggregates
        )
        self.fits_broadcast = (self.measures.pop("_bytes") or 0) <= broadcast_limit(
            rows.sparkSession
        )

    def where(self, condition: Column) -> "Lookup":
        """Return a filtered lookup that reuses the checkpoint and size estimate, which remains an upper bound."""
        filtered = copy.copy(self)
        filtered.rows = self.rows.where(condition)
        return filtered

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` with the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.rows), self.keys, how)
        return salted_join(rows, self.rows, self.keys, how)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform a shuffle join that salts the hot keys in ``rows`` and replicates only their lookup rows."""
    key_hash = {"_key_hash": xxhash64(*keys)}
    hot_keys_df = checkpoint(
        rows.withColumns(key_hash)
        .groupBy("_key_hash")
        .agg(ceil(count("*") / rows_per_task).alias("_shares"))
        .where(col("_shares") > 1)
        .orderBy(desc("_shares"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_shares", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumns(key_hash).join(
            broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_shares")

    # Salting by partition ID splits even exact duplicates and, unlike a random salt, is stable across task retries.
    salted_df = add_salt(rows, pmod(spark_partition_id(), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns)).cast("long")
    for field in rows.schema:
        value = named(field.name)
        if isinstance(field.dataType, StringType):
            size += coalesce(octet_length(value), lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += coalesce(
                octet_length(value.cast("string")) + F.size(value) * _BYTES_PER_FIELD,
                lit(0),
            )
    return size
