"""Parquet storage for a tokenized corpus, with efficient reads by document or token range.

`tokens/` has one row per document, sorted by `doc_id` across the numbered shards. It stores token ids
as a list column alongside the delta-encoded `doc_id`, `shard`, `shard_start` and `n_tokens`. Row
groups and pages are small and every page is indexed, so predicate pushdown on those columns skips
nearly all token data, and selecting only those columns reads none. `shards/` has one row per shard
with its global token offset. It is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from patronkit.llm.corpus import doc_id, valid_utf8_text
from patronkit.llm.runtime import SMALL_BATCH_CONF, iter_chunks, ship_package
from patronkit.llm.tokenization import CHUNK_BYTES, TokenizerFile
from patronkit.operators.joins import join_small_lookup
from patronkit.session import session_settings

TOKEN_FIELDS = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)
SHARD_FIELDS = (
    "shard int, n_documents bigint, n_tokens bigint, longest bigint, start bigint"
)


@dataclass(frozen=True)
class TokenLayout:
    """Parquet settings for token id encoding ('dictionary' or 'delta') and data-skipping granularity."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return Spark's Parquet writer options. Version 2 delta-encodes all non-dictionary integers."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the tokenized corpus in `folder`."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: TokenizerFile,
        layout: TokenLayout = TokenLayout(),
    ) -> None:
        """Tokenize and write every row. The folder must not already contain a corpus.

        Null or empty text yields only the end-of-document token. Rows with the same `doc_id` are
        ordered deterministically, and null ids sort last. Each shuffle partition becomes one shard.
        """
        ship_package(self.spark)
        encode = tokenizer.encoder(self.spark)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
                ids = encode(chunk["text"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": chunk["shard"],
                        "shard_start": token_offset + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                        "ids": pa.ListArray.from_arrays(
                            ids.offsets, ids.values.view("<i4")
                        ),
                    }
                )
                token_offset += len(ids.values)

        # Sort before tokenizing, because a global sort evaluates its input twice.
        texts = docs.select(doc_id(), valid_utf8_text())
        sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        sharded = sorted_texts.select(
            "doc_id", spark_partition_id().alias("shard"), "text"
        )
        tokens = sharded.mapInArrow(encode_shard, TOKEN_FIELDS)
        with session_settings(self.spark, SMALL_BATCH_CONF):
            tokens.write.options(**layout.writer_options()).parquet(
                f"{self.folder}/tokens"
            )

        by_shard = self._tokens().groupBy("shard")
        shard_stats = by_shard.agg(
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
            F.max("n_tokens").alias("longest"),
        )
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_stats.withColumn("start", start).write.parquet(f"{self.folder}/shards")

    def shards(self) -> DataFrame:
        """Return each shard's size, `longest` document length and global token offset."""
        return self.spark.read.schema(SHARD_FIELDS).parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
        return self._with_starts(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens at global offsets `[start, end)` as rows of `doc_id`, `start`, `ids`."""
        slice_start = greatest("start", lit(start))
        slice_end = least(col("start") + col("n_tokens"), lit(end))
        shard = col("shard")
        local_offset = col("shard_start")
        shard_info = struct("shard", "start", "longest")
        first, last = (
            self.shards()
            .where(slice_start < slice_end)
            .agg(F.min(shard_info), F.max(shard_info))
            .first()
        )
        candidates = self._tokens().limit(0)
        if first:
            candidates = self._tokens().where(
                shard.between(first.shard, last.shard)
                & (
                    (shard > first.shard)
                    | (local_offset > start - first.start - first.longest)
                )
                & ((shard < last.shard) | (local_offset < end - last.start))
            )
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        overlapping = self._with_starts(candidates).where(slice_start < slice_end)
        return overlapping.select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKEN_FIELDS).parquet(f"{self.folder}/tokens")

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        shards = self.shards().select("shard", "start")
        return join_small_lookup(
            tokens, shards, "shard", "inner", spread_by="shard_start"
        ).select(
            "doc_id",
            (col("start") + col("shard_start")).alias("start"),
            "n_tokens",
            "ids",
        )
