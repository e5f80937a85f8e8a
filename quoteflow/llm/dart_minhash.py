"""Near-duplicate documents by DartMinHash signatures of their five-word shingles.

Each shingle owns a region as wide as its count in the text. Darts, placed by hashing the shingle,
fall into that region in a fixed order of time; each dart belongs to one of the signature's
coordinates, and the earliest dart of each coordinate is kept. Two texts agree on a coordinate
with a probability equal to the weighted Jaccard similarity of their shingles. Bands of
coordinates bring similar texts together, and whole signatures confirm the clearly similar ones;
pairs near the limit are decided by the exact weighted similarity of their shingles.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.components import component_labels
from quoteflow.llm.pretokens import MAX_REMEMBERED, columns_in_rows
from quoteflow.llm.tables import keep, read_table, text_or_empty, without_ids

SHINGLE_WORDS = 5
#: Weighted Jaccard similarity from which two texts are near-duplicates.
MIN_SIMILARITY = 0.8
COORDINATES = 512
#: Signatures of texts that are 0.8 alike agree in 0.8 of the coordinates, give or take 0.018. Below
#: the first bound texts are not alike, from the second they are; between them shingles decide.
UNSURE_AGREEMENT, SURE_AGREEMENT = 0.72, 0.87
#: Texts that are 0.8 alike share none of 24 bands of 5 coordinates once in 14,000 cases.
BANDS, BAND_WIDTH = 24, 5
#: Texts of a piece of a band's bucket. In a larger bucket every two pieces are compared.
BUCKET_PIECE = 2_000
#: Bits of the filter that tells which texts need an exact comparison.
_MAX_CELLS = 1 << 25
#: Shingles whose darts are thrown side by side.
_SHINGLES_AT_ONCE = 50_000

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each integer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str, word_hashes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text as hashes, and how often each occurs.

    A text of one to four words is one shingle; one without words has none.
    """
    words = _WORD.findall(text.lower())
    for word in words:
        if word not in word_hashes:
            word_hashes[word] = xxhash.xxh64_intdigest(word)
    codes = np.array([word_hashes[word] for word in words], np.uint64)
    width = min(SHINGLE_WORDS, len(codes))
    if not width:
        return codes, codes
    joined = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        joined = mix(joined + _MIX) ^ codes[i : len(codes) - width + 1 + i]
    return np.unique(mix(joined), return_counts=True)


def signatures(weighted: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The earliest dart of each coordinate for each weighted set; 0 where none fell in time."""
    kept = np.zeros(len(weighted) * COORDINATES, np.uint64)
    weights = [counts.astype(float) for _, counts in weighted]
    cells = np.concatenate([np.ceil(w) for w in weights] or [[]]).astype(np.int64)
    total = np.array([w.sum() for w in weights])
    with np.errstate(divide="ignore"):
        deadline = COORDINATES * (np.log(COORDINATES) + 1) / total
    owner = np.repeat(np.repeat(np.arange(len(weighted)), [len(w) for w in weights]), cells)
    cell = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    room = np.repeat(np.concatenate(weights or [[]]), cells) - cell
    seed = mix(np.repeat(np.concatenate([h for h, _ in weighted] or [[]]), cells).astype(np.uint64)
               + cell.astype(np.uint64) * _MIX)
    time = np.zeros(len(owner))
    thrown: list[tuple[np.ndarray, ...]] = []
    while len(owner):
        seed = mix(seed + _MIX)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) / 2.0**53)
        in_time = time <= deadline[owner]
        owner, seed, time, room = (x[in_time] for x in (owner, seed, time, room))
        place = mix(seed ^ _MIX)
        inside = (place >> np.uint64(32)).astype(float) / 2.0**32 <= room
        slot = owner * COORDINATES + (place % np.uint64(COORDINATES)).astype(np.int64)
        thrown.append((time[inside], slot[inside], seed[inside]))
    if thrown:
        times, slots, darts = (np.concatenate(x) for x in zip(*thrown, strict=True))
        earliest = np.full(len(kept), np.inf)
        np.minimum.at(earliest, slots, times)
        first = times == earliest[slots]
        kept[slots[first]] = darts[first]
    return kept.reshape(-1, COORDINATES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_hashes: dict[str, int] = {}
    doc_ids, weighted, size = [], [], 0

    def finish() -> pa.RecordBatch:
        darts = signatures(weighted)
        bands = np.zeros((len(darts), BANDS), np.uint64)
        for i in range(BAND_WIDTH):
            bands = mix(bands + _MIX) ^ darts[:, i * BANDS : (i + 1) * BANDS]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids, pa.int64()),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in (darts & np.uint64(255)).astype(np.uint8)], pa.binary()),
            ],
            ["doc_id", "bands", "signature"],
        )

    for doc_id, text in columns_in_rows(batches, "doc_id", "text"):
        if len(word_hashes) > MAX_REMEMBERED:
            word_hashes.clear()
        found = shingles(text, word_hashes)
        if not len(found[0]):
            continue
        doc_ids.append(doc_id)
        weighted.append(found)
        size += len(found[0])
        if size >= _SHINGLES_AT_ONCE:
            yield finish()
            doc_ids, weighted, size = [], [], 0
    if doc_ids:
        yield finish()


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sure links that connect each cluster of a group of texts.

    Texts that may be alike to one of another cluster come as links to themselves, with their group.
    """
    for batch in batches:
        out: dict[str, list] = {"group": [], "a": [], "b": []}
        for group, ids, signed in columns_in_rows([batch], "group", "ids", "signatures"):
            table = np.frombuffer(b"".join(signed), np.uint8).reshape(-1, COORDINATES)
            left, open_ends = np.arange(len(ids), dtype=np.int32), np.zeros(len(ids), bool)
            while len(left):
                cluster, left, i = [left[0]], left[1:], 0
                unsure: list[tuple[int, np.ndarray]] = []
                while i < len(cluster) and len(left):
                    agreement = (table[left] == table[cluster[i]]).mean(1)
                    near = agreement >= SURE_AGREEMENT
                    out["a"].extend([ids[cluster[i]]] * int(near.sum()))
                    out["b"].extend(ids[j] for j in left[near])
                    unsure.append((cluster[i], left[(agreement >= UNSURE_AGREEMENT) & ~near]))
                    cluster.extend(left[near])
                    left = left[~near]
                    i += 1
                apart = np.zeros(len(ids), bool)
                apart[left] = True
                for own, maybe in unsure:
                    others = maybe[apart[maybe]]
                    open_ends[others] = True
                    open_ends[own] |= len(others) > 0
            out["group"].extend([None] * (len(out["a"]) - len(out["group"])))
            for j in np.flatnonzero(open_ends):
                out["group"].append(group)
                out["a"].append(ids[j])
                out["b"].append(ids[j])
        yield pa.RecordBatch.from_pydict(out, pa.schema([(x, pa.int64()) for x in out]))


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text that has any; repeated ones are numbered, so that all are distinct."""
    word_hashes: dict[str, int] = {}
    for batch in batches:
        ids, listed = [], []
        for doc_id, text in columns_in_rows([batch], "doc_id", "text"):
            if len(word_hashes) > MAX_REMEMBERED:
                word_hashes.clear()
            found, counts = shingles(text, word_hashes)
            if len(found):
                number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                ids.append(doc_id)
                listed.append(mix(np.repeat(found, counts) + number.astype(np.uint64) * _MIX).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(listed, pa.binary())], ["doc_id", "shingles"])


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the texts of a group that are alike by their shingles."""
    for batch in batches:
        out: dict[str, list] = {"a": [], "b": []}
        for ids, listed in columns_in_rows([batch], "ids", "shingles"):
            sizes = np.array([len(x) // 8 for x in listed])
            ends = np.cumsum(sizes)
            kinds, numbers = np.unique(np.frombuffer(b"".join(listed), np.uint64), return_inverse=True)
            left = np.arange(len(ids))
            while len(left):
                cluster, left, i = [left[0]], left[1:], 0
                while i < len(cluster) and len(left):
                    own = cluster[i]
                    held = np.zeros(len(kinds), bool)
                    held[numbers[ends[own] - sizes[own] : ends[own]]] = True
                    shared = np.add.reduceat(held[numbers], ends - sizes, dtype=np.int64)[left]
                    near = shared >= MIN_SIMILARITY * (sizes[left] + sizes[own] - shared)
                    out["a"].extend([ids[own]] * int(near.sum()))
                    out["b"].extend(ids[j] for j in left[near])
                    cluster.extend(left[near])
                    left = left[~near]
                    i += 1
        yield pa.RecordBatch.from_pydict(out, pa.schema([(x, pa.int64()) for x in out]))


def _likely(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `source` whose doc_id may be among those of `wanted`, by a Bloom filter.

    All that are wanted pass, and one in 16 of the others while `wanted` has under two million ids,
    so that the texts of the others are not shuffled. The filter has half a million rows at most.
    """
    cells = min(_MAX_CELLS, 1 << max(10, (wanted.count() * 16).bit_length()))
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(cells))
    bits = wanted.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 AS int))")).alias("bits"))
    return source.withColumn("word", F.shiftright(cell, 6)).join(F.broadcast(bits), "word").filter(
        F.getbit("bits", (cell % 64).cast("int")) == 1).drop("word", "bits")


def _decide(unsure: DataFrame, source: DataFrame) -> DataFrame:
    """Links (a, b) between texts (group, doc_id) of a group, by an exact comparison."""
    wanted = keep(unsure.select("doc_id").distinct(), "unsure-texts")
    listed = keep(
        _likely(source, wanted).join(wanted, "doc_id", "left_semi").select("doc_id", "text")
        .mapInArrow(_list_shingles, "doc_id bigint, shingles binary"),
        "shingles",
    )
    return (
        unsure.join(listed, "doc_id").groupBy("group")
        .agg(F.collect_list(F.struct("doc_id", "shingles")).alias("texts"))
        .select(F.col("texts.doc_id").alias("ids"), F.col("texts.shingles").alias("shingles"))
        .mapInArrow(_exact_links, "a bigint, b bigint").distinct()
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per distinct id: doc_id, class_id (the smallest id of its class) and class_size.

    Documents that are at least about 0.8 alike, directly or through others, form a class. A
    text without words is alone in its class, and so is a null id. Other columns are ignored.
    """
    source = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    signed = keep(
        source.filter("doc_id IS NOT NULL").mapInArrow(
            _sign, "doc_id bigint, bands array<bigint>, signature binary"
        ).withColumn("code", F.xxhash64("signature")),
        "signatures",
    )
    singles = signed.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    singles = keep(
        signed.join(singles, ["code", "doc_id"], "left_semi").dropDuplicates(["doc_id"]),
        "distinct-signatures",
    )
    met = keep(_bucket_links(singles), "near-links")
    links = met.filter("group IS NULL").select("a", "b").distinct()
    unsure = met.filter("group IS NOT NULL").select("group", F.col("a").alias("doc_id"))
    links = links.unionByName(_decide(unsure, source))
    labels = component_labels(keep(links, "confirmed-links"))
    twins = signed.select("doc_id", "code").join(
        F.broadcast(_hot_codes(signed)), "code", "left"
    )
    first = singles.select("code", F.col("doc_id").alias("first_id"))
    members = twins.filter("hot_id IS NOT NULL").select("doc_id", F.col("hot_id").alias("first_id")).unionByName(
        twins.filter("hot_id IS NULL").join(first, "code").select("doc_id", "first_id")
    ).join(labels.toDF("first_id", "label"), "first_id", "left").select(
        "doc_id", F.coalesce("label", "first_id").alias("class_id")
    )
    members = keep(members.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "near-classes")
    sizes = members.groupBy("class_id").agg(F.count("*").alias("class_size"))
    grouped = members.join(_only_large(sizes), "class_id", "left")
    alone = source.select("doc_id").distinct().join(members, "doc_id", "left_anti")
    return grouped.select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size")
    ).unionByName(
        alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    )


def _only_large(sizes: DataFrame) -> DataFrame:
    return sizes.filter("class_size > 1")


def _hot_codes(signed: DataFrame, share: float = 0.001) -> DataFrame:
    """Signatures that over a thousandth of all texts have: fewer than 1,000, whatever the input."""
    least = max(100, int(signed.count() * share))
    return signed.groupBy("code").agg(
        F.min("doc_id").alias("hot_id"), F.count("*").alias("n")
    ).filter(F.col("n") > least).drop("n")


def _bucket_links(singles: DataFrame) -> DataFrame:
    """What `_links` finds among texts with distinct signatures that meet in a bucket."""
    placed = singles.select("doc_id", F.posexplode("bands").alias("band", "key")).select(
        "doc_id", F.xxhash64("band", "key").alias("bucket")
    )
    buckets = placed.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("least"),
        F.expr("bit_xor(xxhash64(doc_id))").alias("members"),
    ).filter("size > 1").groupBy("size", "least", "members").agg(F.min("bucket").alias("bucket"))
    members = keep(
        placed.join(buckets.select("bucket", "size"), "bucket").select("bucket", "size", "doc_id"),
        "bucket-members",
    )
    # A text of piece i goes to the groups (i, j) of all other pieces j, so every two texts meet.
    pieces = F.ceil(F.col("size") / BUCKET_PIECE)
    others = F.when(F.col("pieces") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1), F.col("piece"))
    )
    groups = (
        members.withColumn("pieces", pieces)
        .withColumn("piece", F.pmod(F.xxhash64("doc_id", "bucket"), "pieces"))
        .withColumn("other", F.explode(others))
        .select("doc_id", "bucket", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
    )
    return (
        groups.join(singles.select("doc_id", "signature"), "doc_id")
        .groupBy("bucket", "low", "high")
        .agg(F.collect_list(F.struct("doc_id", "signature")).alias("texts"))
        .select(
            F.xxhash64("bucket", "low", "high").alias("group"),
            F.col("texts.doc_id").alias("ids"), F.col("texts.signature").alias("signatures"),
        )
        .mapInArrow(_links, "group bigint, a bigint, b bigint")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, that of the smallest id, with all its columns.

    If an id is missing or repeated, the rows are numbered and the first one of each class stays, so
    that every row is judged by its own text. Texts without words all stay.
    """
    rows, key = documents, "doc_id"
    if not documents.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        key = "_row"
        rows = keep(documents.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicates(rows, key)
    dropped = classes.filter("doc_id <> class_id").select("doc_id")
    return without_ids(rows, dropped, key).select(*documents.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
