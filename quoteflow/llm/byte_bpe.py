"""Byte-level BPE: texts to token ids and back.

Documents are encoded on the partitions as they are, without a shuffle. A group of documents is cut
into words, and the ranked merges run over all its new words at once, as columns of token ids: the
longest words go first, and shorter ones join when these have shrunk to their length. Decoding
concatenates the tokens' bytes.
"""

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.pretokens import PIECE, columns_in_rows, in_groups, split_chunks
from quoteflow.llm.tables import read_table, text_or_empty

#: Remembered chunks of text, of about 200 bytes each, after which a task's memory starts anew.
MAX_CHUNKS = 600_000
#: Merging words together takes a step for each byte of the longest and looks at all its tokens in
#: each. Words over this many bytes, such as encoded files, are merged one by one with a queue.
MAX_JOINT_BYTES = 128
#: The id of what surrounds a word, and of a pair that doesn't merge: higher than any token.
_NONE = (1 << 31) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(
    documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id",
    text_column: str = "text", decoded: bool = False,
) -> DataFrame:
    """One row per input row: doc_id and token_ids, unsigned 32-bit little-endian integers.

    With `decoded` there is a column of that name too, made from the ids as `decode` makes it; one
    Python worker then does both.
    A null text is an empty one and has no tokens; null and repeated ids come back as they are.
    Other input columns are ignored, whatever their names.
    """
    merges = Merges(ranks)
    pieces = {rank: token for token, rank in ranks.items()} if decoded else None

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _Chunks(merges)
        for group in in_groups(columns_in_rows(batches, "doc_id", "text")):
            doc_ids, texts = zip(*group, strict=True)
            token_ids = chunks.encode(texts)
            made = {"doc_id": pa.array(doc_ids, pa.int64()), "token_ids": pa.array(token_ids, pa.binary())}
            if pieces:
                made["decoded"] = pa.array([_joined_pieces(own, pieces) for own in token_ids], pa.binary())
            yield pa.RecordBatch.from_pydict(made)

    more = ", decoded binary" if decoded else ""
    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text")
    ).mapInArrow(encoded, f"doc_id bigint, token_ids binary{more}")


def decode(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids in a binary column stand for."""
    pieces = {rank: token for token, rank in ranks.items()}

    @F.pandas_udf("binary")
    def joined(encoded: pd.Series) -> pd.Series:
        return encoded.map(lambda ids: _joined_pieces(ids, pieces))

    return joined(token_ids)


def _joined_pieces(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Merges:
    """Ranked merges: again and again, the pair of the lowest rank becomes one token, leftmost first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        found = sorted(
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs, self.merged = np.array([*found, (np.iinfo(np.int64).max, _NONE)], np.int64).T.copy()
        self.letters = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as unsigned 32-bit little-endian integers."""
        out, joint = [b""] * len(words), []
        for i, word in enumerate(words):
            if word in self.ranks:
                out[i] = self.ranks[word].to_bytes(4, "little")
            elif len(word) > MAX_JOINT_BYTES:
                out[i] = np.array(self._merge_alone(word), "<u4").tobytes()
            else:
                joint.append(i)
        for own, tokens in self._merge_jointly([words[i] for i in joint]):
            ids, size = tokens.astype("<u4").tobytes(), 4 * tokens.shape[1]
            for place, i in enumerate(own.tolist()):
                out[joint[i]] = ids[place * size : (place + 1) * size]
        return out

    def _becomes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], _NONE)

    def _merge_jointly(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of words that end with equally many tokens, and a row of tokens for each."""
        lengths = np.array(list(map(len, words)), np.int64)
        starts = np.cumsum(lengths) - lengths
        letters = self.letters[np.frombuffer(b"".join(words), np.uint8)]
        own = np.empty(0, np.int64)
        # Tokens between two edges, and what each of them becomes with the next one.
        width = int(lengths.max(initial=0))
        tokens, becomes = np.empty((0, width + 2), np.int64), np.empty((0, width + 1), np.int64)
        for width in range(width, 0, -1):
            if len(joining := np.flatnonzero(lengths == width)):
                fresh = np.full((len(joining), width + 2), _NONE)
                fresh[:, 1:-1] = letters[starts[joining, None] + np.arange(width)]
                own, tokens = np.concatenate([own, joining]), np.concatenate([tokens, fresh])
                becomes = np.concatenate([becomes, self._becomes(fresh[:, :-1], fresh[:, 1:])])
            at = becomes.argmin(1)
            lowest = becomes[np.arange(len(own)), at]
            done = lowest == _NONE
            if done.any():
                yield own[done], tokens[done, 1:-1]
            own, tokens, becomes, at, lowest = (x[~done] for x in (own, tokens, becomes, at, lowest))
            place, row = np.arange(width + 1), np.arange(len(own))
            kept = place + (place > at[:, None])
            tokens = np.take_along_axis(tokens, kept, 1)
            becomes = np.take_along_axis(becomes, kept[:, :-1], 1)
            tokens[row, at] = lowest
            becomes[row, at - 1] = self._becomes(tokens[row, at - 1], lowest)
            becomes[row, at] = self._becomes(lowest, tokens[row, at + 1])

    def _merge_alone(self, word: bytes) -> list[int]:
        parts: list[bytes] = [word[i : i + 1] for i in range(len(word))]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))

        def rank_at(i: int) -> int | None:
            """The rank of a part with the next one, if both are there and merge."""
            there = i >= 0 and parts[i] and after[i] < len(parts)
            return self.ranks.get(parts[i] + parts[after[i]]) if there else None

        queue = [(rank, i) for i in range(len(parts)) if (rank := rank_at(i)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            if rank_at(i) != rank:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = parts[i] + parts[gone], b"", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for near in (before[i], i):
                if (rank := rank_at(near)) is not None:
                    heapq.heappush(queue, (rank, near))
        return [self.ranks[part] for part in parts if part]


class _Chunks:
    """Encodes texts chunk by chunk, and remembers what it made of them."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known: dict[str, bytes] = {}

    def encode(self, texts: tuple[str, ...]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > MAX_CHUNKS:
            self.known.clear()
        split = list(map(split_chunks, texts))
        firsts = [chunks.pop(0) for chunks in split]
        new = list(set().union(*split).difference(self.known))
        # Most chunks are one plain word, which needs no search for the pattern.
        made = self._encode_pieces(list(map(PIECE.findall, firsts)) + [
            (f" {chunk}",) if chunk.isascii() and chunk.isalpha() else PIECE.findall(f" {chunk}")
            for chunk in new
        ])
        self.known.update(zip(new, made[len(firsts) :], strict=True))
        return [
            first + b"".join(map(self.known.__getitem__, chunks))
            for first, chunks in zip(made, split)
        ]

    def _encode_pieces(self, pieces: list) -> list[bytes]:
        words = list(set().union(*pieces))
        ids = dict(zip(words, self.merges.encode(list(map(str.encode, words))), strict=True))
        return [b"".join(map(ids.__getitem__, own)) for own in pieces]


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests_job(
    spark: SparkSession, tables_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Token counts and digests of every document, with the digest of the text decoded again."""
    ranks = read_ranks(ranks_path or default_ranks_path())
    return encode(read_table(spark, tables_dir, "documents"), ranks, decoded=True).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
