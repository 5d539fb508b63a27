"""Read and write a tokenized corpus as range-coded blocks of ids, in document order.

The corpus is range-partitioned by ``doc_id`` into *shards*, and each shard is split into blocks of
whole documents. Each block decodes independently (see ``range_coder``). Blocks are stored one per
row in uncompressed Parquet files, along with the ids and lengths of their documents. Spark thus
commits the files like any other table, on any file system and regardless of task retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    select_ids_and_texts,
)
from hearthstat.llm.range_coder import decode_block, encode_block
from hearthstat.llm.tokenizing import ID_BYTES, broadcast_tokenizer

IDS_PER_BLOCK = 1 << 21

_BLOCK_SCHEMA = "start_in_shard long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are megabytes each, so the writer must check sizes after every row to keep row groups small.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the ids to the new directory ``path``.

    Documents are sorted by ascending ``doc_id``, nulls first. Duplicates are kept; rows with the
    same id are ordered by a hash of their text. A null text is treated as empty and yields only
    ``eos_id``. A block is flushed once it has at least ``ids_per_block`` ids; documents are never
    split. Empty input produces a directory with no blocks. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            ids = tokenizer.get().documents(batch["text"], eos_id)
            yield from zip(batch["doc_id"].to_pylist(), ids, strict=True)

    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = (
        select_ids_and_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = shards.mapInArrow(
        lambda batches: _blocks(tokenize(batches), ids_per_block), _BLOCK_SCHEMA
    )
    blocks.withColumn("shard", F.spark_partition_id()).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and the binary ``ids``.

    ``start`` is the total number of ids in all preceding documents. A corrupt block fails the job.
    """
    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(path)
    # One small row per write task, so an unpartitioned window and a broadcast are both safe.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_offsets = F.broadcast(
        shard_sizes.select("shard", shard_start.alias("shard_start"))
    )
    blocks_with_offsets = blocks.join(shard_offsets, "shard").selectExpr(
        "shard_start + start_in_shard AS start", "doc_ids", "lengths", "block"
    )
    return blocks_with_offsets.mapInArrow(_decode_documents, _DOCUMENT_SCHEMA)


def _blocks(
    documents: Iterator[tuple[int | None, np.ndarray]], ids_per_block: int
) -> Iterator[pa.RecordBatch]:
    start = 0
    while True:
        doc_ids, token_arrays, n_ids = [], [], 0
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            token_arrays.append(ids)
            n_ids += len(ids)
            if n_ids >= ids_per_block:
                break
        if not token_arrays:
            return
        yield pa.record_batch(
            {
                "start_in_shard": [start],
                "n_ids": [n_ids],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [[len(ids) for ids in token_arrays]],
                "block": [encode_block(np.concatenate(token_arrays))],
            }
        )
        start += n_ids


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            ids = build_binary_array(decode_block(block.as_py()), ID_BYTES * offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": ids.cast(pa.binary()),
                }
            )
