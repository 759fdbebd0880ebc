"""Bloom filter for finding candidate matches in a large DataFrame without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# A filter has at most this many 64-bit words, one per row, which bounds the broadcast size for any
# input. The false positive rate stays low up to ten keys per word.
FILTER_WORDS = 2**20
MAX_FILTER_WORDS = 2**26
FILTER_WORDS_CONFIG_KEY = "spark.farehouse.filterWords"

# Only the low six bits of a shift amount are used, so each term reads a different part of the hash.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset})))" for offset in (40, 48, 56)
)


def flag_possible_matches(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    num_words: int | None = None,
) -> DataFrame:
    """Flag every row whose keys occur in ``lookup_df``, allowing some false positives.

    Key types must match on both sides; null matches null. The Bloom filter is stored as a table.
    Too many lookup keys increase false positives but never cause false negatives, so an exact
    comparison of the flagged rows gives the correct result at any size.

    ``num_words`` is the filter size and defaults to the session's ``spark.farehouse.filterWords``.
    A size of 0 disables the filter: ``lookup_df`` isn't read and every row is flagged. That is
    cheaper once the keys would saturate the largest filter that fits in executor memory.
    """
    if num_words is None:
        num_words = int(
            rows.sparkSession.conf.get(FILTER_WORDS_CONFIG_KEY, str(FILTER_WORDS))
        )
    if not 0 <= num_words <= MAX_FILTER_WORDS:
        raise ValueError(f"A filter has between 0 and {MAX_FILTER_WORDS} words.")
    if not num_words:
        return rows.withColumn(flag_col, lit(True))
    word_index = pmod("_hash", lit(num_words))
    bit_mask = expr(_BLOOM_MASK_SQL)
    bloom_filter_df = (
        lookup_df.select(xxhash64(*keys).alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    return (
        rows.withColumn("_hash", xxhash64(*keys))
        .join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
        .withColumn(flag_col, col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask))
        .drop("_hash", "_word", "_bits")
    )
