"""A Bloom filter on row fingerprints, used to prune non-matching rows before a shuffle."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
)

from fare_engine.scaling.materialize import checkpoint_and_measure

# Maximum size of the broadcast filter, in 64-bit words. With up to four fingerprints per word, the false positive
# rate is about 0.5%. Beyond that the rate rises, which affects performance but not correctness.
MAX_WORDS = 2**22
_FINGERPRINTS_PER_WORD = 4
_BIT_POSITION_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """A Bloom filter built from a single-column DataFrame of 64-bit fingerprints."""

    def __init__(self, fingerprints: DataFrame, max_words: int = MAX_WORDS):
        df, metrics = checkpoint_and_measure(
            fingerprints.toDF("fingerprint"), count=count("*")
        )
        self._word_count = min(
            metrics["count"] // _FINGERPRINTS_PER_WORD + 1, max_words
        )
        self._words = df.groupBy(self._word(col("fingerprint"))).agg(
            bit_or(_bit_mask(col("fingerprint")))
        )

    def possible(self, df: DataFrame, fingerprint: Column) -> DataFrame:
        """Return all matching rows, plus some false positives. Equal fingerprints always get the same result."""
        return self._sift(df, fingerprint, "left_semi")

    def impossible(self, df: DataFrame, fingerprint: Column) -> DataFrame:
        """Return the rows that definitely have no match (the complement of ``possible``)."""
        return self._sift(df, fingerprint, "left_anti")

    def _sift(self, df: DataFrame, fingerprint: Column, how: str) -> DataFrame:
        hash_col, word_col, bits_col = (
            f"{name}_{uuid.uuid4().hex[:8]}" for name in ("fingerprint", "word", "bits")
        )
        is_set = (self._word(col(hash_col)) == col(word_col)) & (
            bitwise_not(bits_col).bitwiseAND(_bit_mask(col(hash_col))) == 0
        )
        return (
            df.withColumn(hash_col, fingerprint)
            .join(broadcast(self._words.toDF(word_col, bits_col)), is_set, how)
            .drop(hash_col)
        )

    def _word(self, fingerprint: Column) -> Column:
        return pmod(fingerprint, lit(self._word_count))


def _bit_mask(fingerprint: Column) -> Column:
    positions = (
        shiftrightunsigned(fingerprint, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_POSITION_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
