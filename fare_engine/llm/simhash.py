"""SimHash fingerprinting of sliding word windows and multi-index Hamming search, using native Spark functions.

A fingerprint bit is set if it is set in a majority of the window's word hashes. The 64 one-byte counters are
packed into eight longs, so a single addition updates eight counters. Partial sums are precomputed for each
stride of words and then for 2, 4, 8 or 16 strides, so any window is the sum of two entries.
"""

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    zip_with,
)

# Window widths in strides. Each is the sum of two powers of two.
WINDOW_STRIDES = (2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 24)
# A larger stride would overflow the one-byte counters for the widest window.
MAX_STRIDE = 4
BLOCKS, BLOCK_BITS = 4, 16
_EACH_NIBBLE = 0x1111111111111111
_EACH_BYTE = 0x0101010101010101
_MAJORITY_BIT = 6


def with_fingerprints(df: DataFrame, stride: int, widths: list[int]) -> DataFrame:
    """Return one row per window over the word ``hashes``, with its 0-based ``start``, ``width`` and ``fingerprint``.

    Windows start every ``stride`` words. Each of ``widths`` must be a ``WINDOW_STRIDES`` value times the stride.
    """
    window_params = [_window_params(width, stride) for width in widths]
    counters_df = _with_counters(
        df, stride, top_level=max(params["first_level"] for params in window_params)
    )
    params_array = array(
        *(
            struct(*(lit(value).alias(name) for name, value in params.items()))
            for params in window_params
        )
    )
    last_step = col("strides") - (col("width") / stride).cast("int")
    windows = counters_df.select("*", inline(params_array)).withColumn(
        "step", explode(when(last_step >= 0, sequence(lit(0), last_step)))
    )
    indexed_windows = windows.withColumns(
        {
            "first": col("first_level") * col("strides") + col("step"),
            "second": col("second_level") * col("strides")
            + col("step")
            + col("second_step"),
        }
    )
    bits = []
    for lane in range(8):
        counters = col(f"counters_{lane}")
        total = get(counters, "first") + get(counters, "second") + col("bias")
        bits.append(
            shiftleft(
                shiftrightunsigned(total, _MAJORITY_BIT).bitwiseAND(_EACH_BYTE), lane
            )
        )
    fingerprint = reduce(lambda left, right: left.bitwiseOR(right), bits).alias(
        "fingerprint"
    )
    return indexed_windows.select(
        *df.columns, (col("step") * stride).alias("start"), "width", fingerprint
    )


def block_key(width: Column, block: Column, fingerprint: Column) -> Column:
    """Pack the window width, block index and that block's fingerprint bits into a single join key."""
    return (
        width.cast("long") * BLOCKS + block
    ) * 2**BLOCK_BITS + _extract_block_bits(fingerprint, block)


def block_probe_masks(radius: int) -> list[int]:
    """Return the XOR masks for probing a block. Fingerprints within the radius differ by one of them in some block."""
    bit_combinations = (
        bits
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def is_match(xor_bits: Column, block: Column, radius: int) -> Column:
    """Check that fingerprints with this XOR are within the Hamming radius and ``block`` is the first to match."""
    block_matches = [
        bit_count(_extract_block_bits(xor_bits, lit(index))) <= radius // BLOCKS
        for index in range(BLOCKS)
    ]
    first_block = coalesce(
        *(when(matches, index) for index, matches in enumerate(block_matches))
    )
    return (bit_count(xor_bits) <= radius) & block.eqNullSafe(first_block)


def _extract_block_bits(fingerprint: Column, block: Column) -> Column:
    return call_function(
        "shiftrightunsigned", fingerprint, block * BLOCK_BITS
    ).bitwiseAND(2**BLOCK_BITS - 1)


def _window_params(width: int, stride: int) -> dict:
    """Return the positions of a window's two partial sums and the bias that makes a majority set ``_MAJORITY_BIT``."""
    num_strides = width // stride
    if (
        stride > MAX_STRIDE
        or num_strides * stride != width
        or num_strides not in WINDOW_STRIDES
    ):
        raise ValueError(f"no windows of {width} words at a stride of {stride}")
    first_level = (num_strides - 1).bit_length() - 1
    return {
        "width": width,
        "first_level": first_level,
        "second_level": (num_strides - 2**first_level).bit_length() - 1,
        "second_step": 2**first_level,
        "bias": (2**_MAJORITY_BIT - width // 2 - 1) * _EACH_BYTE,
    }


def _with_counters(df: DataFrame, stride: int, top_level: int) -> DataFrame:
    """Add ``counters_k``, which counts bit k of each byte over 1 stride from every step, then 2 strides, and so on."""
    num_strides = col("strides")
    strides_df = df.withColumn("strides", (size("hashes") / stride).cast("int"))
    starts = when(
        num_strides > 0, sequence(lit(0), (num_strides - 1) * stride, lit(stride))
    )
    # Counts for a single stride fit in a nibble, which halves the work per word.
    sums_df = strides_df.withColumns(
        {f"nibbles_{bit}": _nibble_counts(starts, stride, bit) for bit in range(4)}
    )
    sums_df = sums_df.withColumns(
        {
            f"sums_0_{lane}": _widen_nibbles(f"nibbles_{lane % 4}", lane // 4)
            for lane in range(8)
        }
    )
    for level in range(top_level):
        next_sums = {
            f"sums_{level + 1}_{lane}": _merge_adjacent_sums(
                f"sums_{level}_{lane}", 2**level
            )
            for lane in range(8)
        }
        sums_df = sums_df.withColumns(next_sums)
    levels = range(top_level + 1)
    counters = [
        concat(*(f"sums_{level}_{lane}" for level in levels)).alias(f"counters_{lane}")
        for lane in range(8)
    ]
    return sums_df.select(*df.columns, "strides", *counters)


def _nibble_counts(starts: Column, stride: int, bit: int) -> Column:
    def count_stride_bits(start: Column) -> Column:
        hashes = (
            get("hashes", start + offset if offset else start)
            for offset in range(stride)
        )
        return reduce(
            add,
            (
                shiftrightunsigned(value, bit).bitwiseAND(_EACH_NIBBLE)
                for value in hashes
            ),
        )

    return transform(starts, count_stride_bits)


def _widen_nibbles(nibbles_col: str, nibble_index: int) -> Column:
    return transform(
        nibbles_col,
        lambda packed: shiftrightunsigned(packed, 4 * nibble_index).bitwiseAND(
            0xF * _EACH_BYTE
        ),
    )


def _merge_adjacent_sums(sums_col: str, num_strides: int) -> Column:
    return zip_with(
        sums_col,
        F.slice(sums_col, num_strides + 1, col("strides")),
        lambda left, right: left + right,
    )
