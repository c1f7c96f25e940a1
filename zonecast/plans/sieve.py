"""A size-bounded Bloom filter for prefiltering wide rows before a shuffle join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

from zonecast.plans.staging import quote_identifier

# Each key sets three bits of one 64-bit word. At this load the false positive rate is under 1%.
_KEYS_PER_WORD = 4
# Cap the filter's row count so that it is safe to broadcast. Exceeding its key capacity only
# passes more false positives to the exact join.
_MAX_WORDS = 1 << 22


class BloomFilter:
    """A Bloom filter over a materialised table's keys, with no false negatives."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._n_words = min(table.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index, mask = self._signature(table)
        self._words = table.groupBy(word_index.alias("word")).agg(
            bit_or(mask).alias("bits")
        )

    def _signature(self, df: DataFrame):
        keys = [df[quote_identifier(key)] for key in self._keys]
        one = lit(1).cast("bigint")
        bit1, bit2, bit3 = (
            call_function("shiftleft", one, F.hash(*keys, lit(seed)))
            for seed in range(3)
        )
        return pmod(xxhash64(*keys), self._n_words), bit1.bitwiseOR(bit2).bitwiseOR(
            bit3
        )

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._signature(df)
        might_contain = (word_index == self._words["word"]) & (
            mask.bitwiseAND(self._words["bits"]) == mask
        )
        return df.join(broadcast(self._words), might_contain, how)

    def likely(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus any false positives."""
        return self._filter(df, "left_semi")

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the complement of `likely`: rows whose key is definitely not in the table."""
        return self._filter(df, "left_anti")
