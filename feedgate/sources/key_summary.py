"""A persisted Bloom filter over a table's keys, used to cheaply identify incoming keys that are definitely new.

The filter is a table of 512-bit blocks, with all bits for a key in a single block. It can therefore be built with
an aggregation and probed with a join, without any process loading it fully into memory. At two bytes per key, the
false positive rate is about 0.1% (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007).
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions import sql
from feedgate.operators import joins
from feedgate.sources.files import Files, escape_glob

_KEYS_PER_BLOCK = 32
_WORDS = [f"_word_{index}" for index in range(8)]
_BLOCK_SCHEMA = ", ".join(f"{column} BIGINT" for column in ["_block", *_WORDS])
_BLOCK_BYTES = 8 * (1 + len(_WORDS))
# A key sets one bit in each word of its block, chosen by six bits of a second hash.
_BIT_MASKS = {
    word: f"shiftleft(1L, int(shiftright(_choice, {6 * index}) & 63))"
    for index, word in enumerate(_WORDS)
}


@dataclass(frozen=True)
class KeySummary:
    folder: str
    key: Sequence[str]
    blocks: int

    @classmethod
    def save(
        cls, stored_df: DataFrame, key_columns: Sequence[str], directory: str
    ) -> "KeySummary":
        """Build a Bloom filter over the ``key_columns`` of ``stored_df`` and write it to a new directory."""
        summary = cls(
            directory, list(key_columns), stored_df.count() // _KEYS_PER_BLOCK + 1
        )
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASKS.items()
        )
        summary._hashed(stored_df).groupBy("_block").agg(*word_aggs).write.parquet(
            f"{directory}/blocks"
        )
        metadata_json = json.dumps({"key": summary.key, "blocks": summary.blocks})
        Files(stored_df.sparkSession).create(f"{directory}/summary.json", metadata_json)
        return summary

    @classmethod
    def load(cls, files: Files, directory: str) -> "KeySummary":
        return cls(
            directory, **json.loads(files.read_text(f"{directory}/summary.json"))
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Probe the filter and add ``maybe_stored``. ``df`` needs ``row_id`` and key columns of the stored types."""
        blocks_df = df.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(
            escape_glob(f"{self.folder}/blocks")
        )
        if self.blocks * _BLOCK_BYTES <= joins.BROADCAST_BYTES:
            joined_df = self._hashed(df).join(F.broadcast(blocks_df), "_block", "left")
        else:
            joined_df = joins.salted_join(
                self._hashed(df), blocks_df, ["_block"], spread_by="row_id", how="left"
            )
        all_bits_set = sql.all_of(
            f"{word} & {mask} != 0" for word, mask in _BIT_MASKS.items()
        )
        return joined_df.selectExpr(
            *map(sql.name, df.columns), f"{all_bits_set} IS TRUE AS maybe_stored"
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        key_sql = ", ".join(map(sql.name, self.key))
        block_sql = f"pmod(xxhash64({key_sql}), {self.blocks}L)"
        return df.selectExpr(
            "*", f"{block_sql} AS _block", f"xxhash64(1, {key_sql}) AS _choice"
        )
