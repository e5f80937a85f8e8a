"""Runs of words that repeat with a period, found by block convolution.

A run is a stretch of words with smallest period q, at least twice as long as q, that cannot be
extended. For every power of two L the text is cut into blocks of L words. A run whose period is
about 2 L to 4 L words holds a whole block and that block's copy one period later, so the sum of
squared differences between the block and the window after it is zero at that distance. The sums
come from an exact number-theoretic transform, and each distance found is extended word by word.

A word that occurs only once in a text, or only once between two such words, lies in no run. These
words cut a text into passages first, and passages shorter than a run are passed over.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.number_transform import MAX_SIZE, MODULUS, correlate
from quoteflow.llm.pretokens import columns_in_rows
from quoteflow.llm.tables import text_or_empty

MIN_LENGTH = 12
#: Words of a long block that are compared; the extension compares the others.
_BLOCK_WORDS = 256
#: Words searched together, and values transformed together.
_WORDS_AT_ONCE, _VALUES_AT_ONCE = 200_000, 1 << 18

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _scales(longest: int, min_length: int) -> dict[int, tuple[int, int]]:
    """Block length -> shortest and longest period that it finds in texts of `longest` words.

    A run of n words holds a block of L and its copy q words later if n >= q + 2 L - 1.
    """
    found: dict[int, tuple[int, int]] = {}
    period = 1
    while 2 * period <= longest:
        room = max(min_length, 2 * period) - period + 1
        block = 1 << max(room // 2, 1).bit_length() - 1
        last = period if 2 * period < min_length else min(4 * block - 2, longest // 2)
        low, high = found.get(block, (period, last))
        found[block] = min(low, period), max(high, last)
        period = last + 1
    return found


def _passages(words: np.ndarray, min_length: int) -> np.ndarray:
    """(start, end) of the passages in which every word occurs twice or more."""
    places = np.arange(len(words))
    kept, size = words, -1
    while len(places) and len(places) != size:
        size = len(places)
        part = np.cumsum(np.diff(places, prepend=-2) != 1) - 1
        lengths = np.bincount(part)
        long = lengths[part] >= min_length
        places, kept, part = places[long], kept[long], part[long]
        if len(places):
            _, same, times = np.unique(part * (words.max() + 1) + kept, return_inverse=True, return_counts=True)
            repeated = times[same] > 1
            places, kept = places[repeated], kept[repeated]
    edges = np.flatnonzero(np.diff(places, prepend=-2, append=-2) != 1)
    return np.column_stack([places[edges[:-1]], places[edges[1:] - 1] + 1]) if len(places) else np.empty((0, 2), int)


def _blocks(passages: np.ndarray, block: int, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks that have `room` words up to their passage's end, and those ends."""
    first = -(-passages[:, 0] // block)
    count = np.maximum((passages[:, 1] - room) // block - first + 1, 0)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return (np.repeat(first, count) + number) * block, np.repeat(passages[:, 1], count)


def _copies(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, low: int, high: int):
    """(start, distance) of each block's copies `low` to `high` words later, by squared differences."""
    size = min(1 << (high - low + width - 1).bit_length(), MAX_SIZE)
    step = size - width + 1
    pieces = -(-(np.minimum(high, ends - width - starts) - low + 1) // step)
    owner = np.repeat(np.arange(len(starts)), pieces)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    padded = np.concatenate([words, np.zeros(size, np.int64)]) % MODULUS
    squares = np.concatenate([[0], np.cumsum(padded * padded % MODULUS)])
    rows = max(_VALUES_AT_ONCE // size, 1)
    for i in range(0, len(owner), rows):
        own = starts[owner[i : i + rows]]
        after = own + low + piece[i : i + rows] * step
        products = correlate(
            padded[own[:, None] + np.arange(width)].astype(float),
            padded[after[:, None] + np.arange(size)].astype(float),
        )
        offsets = after[:, None] + np.arange(step)
        in_windows = squares[offsets + width] - squares[offsets]
        in_blocks = squares[own + width] - squares[own]
        sums = (in_blocks[:, None] + in_windows - 2 * np.rint(products).astype(np.int64)) % MODULUS
        row, offset = np.nonzero(sums == 0)
        distance = offset + (after - own)[row]
        inside = (distance <= high) & (own[row] + distance + width <= ends[owner[i : i + rows]][row])
        yield own[row][inside], distance[inside]


def _reach(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two texts have in common from their beginnings on."""
    done, step, most = 0, 64, min(len(left), len(right))
    while done < most:
        differ = left[done : done + step][: most - done] != right[done : done + step][: most - done]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + len(differ), step * 4
    return most


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """(start, length, period) of every run in a sequence of numbered words, in that order."""
    passages = _passages(words, min_length)
    longest = int((passages[:, 1] - passages[:, 0]).max(initial=0))
    runs: dict[tuple[int, int], int] = {}
    run_end, run_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    for block, (low, high) in sorted(_scales(longest, min_length).items(), key=lambda scale: scale[1]):
        width = min(block, _BLOCK_WORDS)
        starts, ends = _blocks(passages, block, low + width)
        found = list(_copies(words, starts, ends, width, low, high)) if len(starts) else []
        if not found:
            continue
        places, distances = map(np.concatenate, zip(*found, strict=True))

        def news(at: np.ndarray, period: np.ndarray | int) -> np.ndarray:
            """Which copies are more than later periods of a run that is known already."""
            return (run_end[at] < at + period + width) | (period % run_period[at] != 0)

        new = news(places, distances)
        order = np.lexsort((places[new], distances[new]))
        places, distances = places[new][order], distances[new][order]
        bounds = np.flatnonzero(np.diff(distances, prepend=0, append=0))
        for a, b in itertools.pairwise(bounds):
            period, at = int(distances[a]), places[a:b]
            at = at[news(at, period)]
            while len(at):
                seed = int(at[0])
                end = seed + period + _reach(words[seed:], words[seed + period :])
                start = seed - _reach(words[:seed][::-1], words[: seed + period][::-1])
                at = at[np.searchsorted(at, max(end - period, seed + 1)) :]
                if end - start >= max(min_length, 2 * period):
                    runs[start, end] = min(period, runs.get((start, end), period))
                    further = run_end[start:end] < end
                    run_end[start:end][further] = end
                    run_period[start:end][further] = runs[start, end]
    listed = sorted((start, end - start, period) for (start, end), period in runs.items())
    return np.array(listed, np.int64).reshape(-1, 3)


def _search(min_length: int):
    def results(doc_ids: list, texts: list[list[bytes]], words: list[int]) -> pa.RecordBatch:
        counts = np.array([len(own) for own in texts], np.int64)
        bounds = np.concatenate([[0], np.cumsum(counts + 1)])
        runs = find_runs(np.array(words, np.int64), min_length)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        first = np.searchsorted(runs[:, 0], bounds)
        listed = runs - np.repeat(bounds[:-1], np.diff(first))[:, None] * [1, 0, 0]
        collapsed = [
            b" ".join(own if a == b else itertools.compress(own, kept[start : start + len(own)].tolist()))
            for own, start, a, b in zip(texts, bounds, first, first[1:])
        ]
        return pa.RecordBatch.from_arrays([
            pa.array(doc_ids, pa.int64()), pa.array(counts),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(listed[:, i]) for i in range(3)], fields=list(_RUN))),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ], ["doc_id", "n_words", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, words, number = [], [], [], itertools.count()
        for doc_id, text in columns_in_rows(batches, "doc_id", "text"):
            own = text.encode().split()
            doc_ids.append(doc_id)
            texts.append(own)
            # Texts share no numbers, and a number of its own ends each, so no passage spans two texts.
            words.extend(map(defaultdict(number.__next__).__getitem__, own))
            words.append(next(number))
            if len(words) >= _WORDS_AT_ONCE:
                yield results(doc_ids, texts, words)
                doc_ids, texts, words, number = [], [], [], itertools.count()
        if doc_ids:
            yield results(doc_ids, texts, words)

    return search


def periodic_runs(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = MIN_LENGTH
) -> DataFrame:
    """One row per input row: doc_id, n_words, runs and collapsed.

    Words are what ASCII white space separates. `runs` lists start, length and period in words, by
    start and then length; `collapsed` is the text with each run cut to its first period. A null
    text is an empty one. Null and repeated ids come back as they are; other columns are ignored.
    """
    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text")
    ).mapInArrow(_search(min_length), f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")
