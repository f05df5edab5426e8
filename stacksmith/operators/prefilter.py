"""Keep the rows that may match a smaller table, before an exact join shuffles them.

The smaller table's keys are hashed into a Bloom filter of 64-bit words, 16 bits a key.
Each key sets two bits of one word, so a lookup is one broadcast join by word number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4


def _word_and_bits(key: str, n_words: int) -> tuple[Column, Column]:
    """The word that a key belongs to, and the bits it sets there."""
    places = F.xxhash64(F.col(key), F.lit("bits"))
    first, second = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(h, F.lit(64)).cast("int"))
        for h in (places, F.shiftright(places, 6))
    )
    return F.pmod(F.xxhash64(key), F.lit(n_words)), first.bitwiseOR(second)


def possible_matches(df: DataFrame, key: str, others: DataFrame, max_keys: int = 8_000_000) -> DataFrame:
    """Rows of ``df`` whose ``key`` may occur in the column ``key`` of ``others``, of the same type.

    Every row with a match stays, and about one in fifty of the rest; an exact join has to
    follow.  Rows without a key match nothing and go.  ``others`` is read twice, so it should be
    stored.  With more than ``max_keys`` rows there, the filter would be too large to
    broadcast, and all rows with a key stay.
    """
    keyed, keys = df.filter(F.col(key).isNotNull()), others.filter(F.col(key).isNotNull())
    n_keys = keys.count()
    if n_keys > max_keys:
        return keyed
    n_words = n_keys // KEYS_PER_WORD + 1
    word, bits = _word_and_bits(key, n_words)
    words = keys.select(word.alias("_word"), bits.alias("_set")).groupBy("_word").agg(F.bit_or("_set").alias("_set"))
    there = (word == F.col("_word")) & (bits.bitwiseAND(F.col("_set")) == bits)
    return keyed.join(F.broadcast(words), there, "left_semi")
