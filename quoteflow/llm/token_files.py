"""Token files for training: all documents' ids in one long array, with compact boundaries.

The array is stored in blocks, in ascending order of document id. A block is a row of a Parquet
folder: the ids (two bytes each while the vocabulary allows), and two Elias-Fano lists, one of
the documents' end positions and one of their ids. Spark's writer commits the files, so a lost
executor leaves no half-written block.
"""

import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.elias_fano import EliasFano
from quoteflow.llm.pretokens import MAX_REMEMBERED, columns_in_rows, in_groups, split_chunks
from quoteflow.llm.tables import read_table, text_or_empty
from quoteflow.plans.workspace import fresh_root

#: Ids in a block; a document is never split, so a longer one is a block of its own.
BLOCK_TOKENS = 2_000_000

_LIST = "struct<count:bigint,low_width:int,low:binary,high:binary,samples:binary>"
_BLOCK = (
    "shard int, block int, n_tokens bigint, n_without_id bigint, first_id bigint, "
    f"id_bytes int, ids binary, ends {_LIST}, doc_ids {_LIST}"
)
_ARROW_LIST = pa.struct([
    ("count", pa.int64()), ("low_width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
    ("samples", pa.binary()),
])


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Tokenize every document, append `end_id` to each, and write the files to a new folder.

    Documents without an id come first. A null text is empty and has only the end id. Repeated
    rows are written as often as they occur; other columns are ignored, whatever their names.
    """
    ordered = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text")
    ).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(
        _blocks_of(tokenizer_path, end_id), _BLOCK
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and token_ids.

    token_ids holds unsigned 32-bit little-endian integers, the end id included.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    sizes = blocks.select("shard", "block", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = shards.select(
        "shard",
        F.coalesce(F.sum("shard_tokens").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"),
    )
    starts = sizes.withColumn(
        "in_shard",
        F.coalesce(F.sum("n_tokens").over(before.partitionBy("shard").orderBy("block")), F.lit(0)),
    ).join(shard_starts, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("in_shard")).alias("start")
    )
    return blocks.join(starts, ["shard", "block"]).mapInArrow(
        _documents_of, "doc_id bigint, start bigint, token_ids binary"
    )


class _Encoder:
    """Encodes texts chunk by chunk. Chunks not met before are encoded together, which is faster."""

    def __init__(self, tokenizer_path: str, end_id: int):
        # Tasks run side by side already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        self.kind = "H" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "I"
        self.end = struct.pack(f"<{self.kind}", end_id)
        self.known: dict[str, bytes] = {}

    def _encode(self, chunks: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}{self.kind}", *ids) for ids in (one.ids for one in found)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        firsts, rests = [], []
        for text in texts:
            first, *rest = split_chunks(text)
            firsts.append(first)
            rests.append(rest)
        new = list(set().union(*rests).difference(self.known))
        self.known.update(zip(new, self._encode([f" {chunk}" for chunk in new]), strict=True))
        return [
            first + b"".join(map(self.known.__getitem__, rest)) + self.end
            for first, rest in zip(self._encode(firsts), rests, strict=True)
        ]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_path: str, end_id: int) -> _Encoder:
    """A Python worker keeps its encoder, with the chunks it knows, from task to task."""
    return _Encoder(tokenizer_path, end_id)


def _blocks_of(tokenizer_path: str, end_id: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path, end_id)
        id_bytes = len(encoder.end)
        doc_ids, encoded, size, number, shard = [], [], 0, 0, 0
        for group in in_groups(columns_in_rows(batches, "shard", "doc_id", "text")):
            for (shard, doc_id, _), ids in zip(group, encoder.encode([row[-1] for row in group]), strict=True):
                doc_ids.append(doc_id)
                encoded.append(ids)
                size += len(ids)
                if size >= BLOCK_TOKENS * id_bytes:
                    yield _block(shard, number, doc_ids, encoded, id_bytes)
                    doc_ids, encoded, size, number = [], [], 0, number + 1
        if doc_ids:
            yield _block(shard, number, doc_ids, encoded, id_bytes)

    return blocks


def _block(shard: int, number: int, doc_ids: list, encoded: list, id_bytes: int) -> pa.RecordBatch:
    known = np.array([x for x in doc_ids if x is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(x) // id_bytes for x in encoded])
    row = {
        "shard": shard, "block": number, "n_tokens": int(ends[-1]),
        "n_without_id": len(doc_ids) - len(known), "first_id": first, "id_bytes": id_bytes,
        "ids": b"".join(encoded), "ends": vars(EliasFano.encode(ends)),
        "doc_ids": vars(EliasFano.encode(known - first)),
    }
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(),
             _ARROW_LIST, _ARROW_LIST]
    arrays = [pa.array([value], kind) for value, kind in zip(row.values(), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, list(row))


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            ends = EliasFano(**row["ends"]).decode()
            starts = np.concatenate([[0], ends[:-1]])
            doc_ids = [None] * row["n_without_id"] + (
                EliasFano(**row["doc_ids"]).decode() + row["first_id"]
            ).tolist()
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()), pa.array(starts + row["start"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ],
                ["doc_id", "start", "token_ids"],
            )


def token_files_job(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents as token files, read them back, and return where each one lies."""
    path = fresh_root(spark, "token-files")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
