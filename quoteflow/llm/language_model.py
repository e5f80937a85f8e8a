"""Language-model scores: how probable each document's text is, given the corpus.

Restaurants of a hierarchical Pitman-Yor model stand on four floors. Each document's own one holds
the words read so far; its new tables are customers of the restaurant of the preceding word, see
`word_contexts`; the new tables there are customers of the corpus's restaurant, which all words
share; and that one's new tables are named by the spelling model in `pitman_yor`. Every distinct
word is scored once for the corpus. Common words then reach the documents as a bounded broadcast
table, and rare ones by a join.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import pitman_yor as py
from quoteflow.llm.pretokens import columns_in_rows
from quoteflow.llm.tables import in_fold, keep, read_table, text_or_empty
from quoteflow.llm.word_contexts import CLASSES, NEW_WORD, OWN_CLASSES, WordClasses, WordContexts

#: Words, of up to so many bytes, that go to every executor; all others are joined.
COMMON_WORDS, COMMON_BYTES = 200_000, 64
#: Of a document's own restaurant: the weight of the corpus against the words read so far.
DOCUMENT_STRENGTH, DOCUMENT_DISCOUNT = 400.0, 0.5
_COUNTED_AT_ONCE = 500_000
_LETTERS_AT_ONCE = 2_000_000
_PAIRS_AT_ONCE = 1_000_000

#: The end of a text counts as a word without letters.
END_WORD = b""


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, then the end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END_WORD]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {False: Counter(), True: Counter()}

    def finish() -> Iterator[pa.RecordBatch]:
        for held_out, own in counts.items():
            zeros = [0] * len(own)
            found = list(own.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(own), pa.binary()), pa.array(zeros if held_out else found, pa.int64()),
                 pa.array(found, pa.int64())],
                ["word", "trained", "seen"],
            )
            own.clear()

    for held_out, text in columns_in_rows(batches, "held_out", "text"):
        counts[held_out].update(words_of(text))
        if sum(map(len, counts.values())) > _COUNTED_AT_ONCE:
            yield from finish()
    yield from finish()


def fit_contexts(texts: DataFrame, classes: WordClasses) -> WordContexts:
    """Count which classes of words follow which in all texts, and seat them."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(CLASSES * CLASSES, np.int64), [], 0

        def add() -> None:
            if waiting:
                total[:] += np.bincount(np.concatenate(waiting), minlength=len(total))
                waiting.clear()

        for (text,) in columns_in_rows(batches, "text"):
            own = classes.of(words_of(text))
            # What precedes a text is an end.
            waiting.append(np.roll(own, 1) * CLASSES + own)
            held += len(own)
            if held > _PAIRS_AT_ONCE:
                add()
                held = 0
        add()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = texts.mapInArrow(count_pairs, "cell bigint, n bigint").groupBy("cell").agg(
        F.sum("n").alias("n")).orderBy("cell").toArrow()
    return WordContexts(*(cells[name].to_numpy() for name in ("cell", "n")))


def with_customers(vocabulary: DataFrame, classes: WordClasses, sent_up: np.ndarray) -> DataFrame:
    """Add each word's class, and how many customers it has in the corpus's restaurant."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, trained = classes.of(batch.column("word").to_pylist()), batch.column("trained").to_numpy()
            customers = np.maximum(np.minimum(trained, 1), np.rint(trained * sent_up[own]).astype(np.int64))
            yield batch.append_column("class", pa.array(own)).append_column("customers", pa.array(customers))

    schema = "word binary, trained bigint, seen bigint, class bigint, customers bigint"
    return keep(vocabulary.mapInArrow(add, schema), "customers")


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of words cut so that their letters fit in memory as numbers."""
    for batch in batches:
        rows = max(1, batch.num_rows * _LETTERS_AT_ONCE // max(batch.column("word").nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def fit_spelling(vocabulary: DataFrame, discount: float, strength: float) -> py.SpellingModel:
    """Learn spelling from the tables of all trained words; seated twice, at first one table each."""
    words = vocabulary.filter("trained > 0").select("word", "customers")
    context = vocabulary.sparkSession.sparkContext

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            data = b"".join(batch.column("word").to_pylist())
            total += np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int64()), pa.array(total)], ["byte", "n"])

    letters = words.mapInArrow(count_bytes, "byte bigint, n bigint").groupBy("byte").agg(
        F.sum("n").alias("n")).toPandas()
    byte_counts = np.zeros(256, np.int64)
    byte_counts[letters["byte"]] = letters["n"]
    classes, model = py.letter_classes(byte_counts), None
    for sweep in range(2):
        shared = context.broadcast(model)

        def count_cells(batches: Iterator[pa.RecordBatch], sweep=sweep, shared=shared):
            random = np.random.default_rng(sweep)
            for batch in _in_slices(batches):
                own = batch.column("word").to_pylist()
                tables = np.ones(len(own), np.int64)
                if shared.value:
                    named = 10 ** shared.value.log_probabilities(own)
                    customers = batch.column("customers").to_numpy()
                    tables = py.seat(customers, strength * named, discount, random)
                cells, owner, _ = py.spell(own, classes)
                distinct, at = np.unique(cells, return_inverse=True)
                counts = np.bincount(at, tables[owner], len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(counts)], ["cell", "n"])

        cells = words.mapInArrow(count_cells, "cell bigint, n bigint").groupBy("cell").agg(
            F.sum("n").alias("n")).orderBy("cell").toArrow()
        known = [cells[name].to_numpy() if len(cells) else np.zeros(1, np.int64) for name in ("cell", "n")]
        model = py.fit_spelling(*known, classes)
    return model


def score_words(vocabulary: DataFrame) -> tuple[DataFrame, int]:
    """(word, seen, class, known, base, model) with log10 probabilities, and the number of trained words.

    base: each word's smoothed share alone. model: the prediction of the corpus's restaurant, before
    the preceding word is looked at. For both, all words outside the trained ones are one outcome, "a
    new word".
    """
    count_if = lambda condition: F.count_if(F.expr(condition))
    n, size, distinct, once, twice = vocabulary.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.coalesce(F.sum("customers"), F.lit(0)),
        count_if("trained > 0"), count_if("customers = 1"), count_if("customers = 2"),
    ).first()
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    # The weight of opening a table is near its value once all words are seated.
    strength = 1.0 + discount * distinct
    spelling = vocabulary.sparkSession.sparkContext.broadcast(fit_spelling(vocabulary, discount, strength))

    def name_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            named = 10.0 ** spelling.value.log_probabilities(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([float(named.sum())])], ["named"])

    named_known = vocabulary.filter("trained > 0").mapInArrow(name_known, "named double").agg(
        F.coalesce(F.sum("named"), F.lit(0.0))).first()[0]
    new_word = strength / (1.0 + size) * max(1e-3, 1 - named_known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        for batch in _in_slices(batches):
            trained, customers = (batch.column(name).to_numpy() for name in ("trained", "customers"))
            named = 10.0 ** spelling.value.log_probabilities(batch.column("word").to_pylist())
            tables = np.mean([py.seat(customers, strength * named, discount, random) for _ in range(4)], 0)
            chance = (customers - discount * tables + strength * named) / (1.0 + size)
            chance = np.where(trained > 0, chance, new_word)
            base = np.log10((trained + 0.5) / (n + 0.5 * (distinct + 1)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("word", "seen", "class")), pa.array(trained > 0),
                 pa.array(base), pa.array(np.log10(np.maximum(chance, 1e-300)))],
                ["word", "seen", "class", "known", "base", "model"],
            )

    schema = "word binary, seen bigint, class bigint, known boolean, base double, model double"
    return keep(vocabulary.mapInArrow(score, schema), "word-scores"), n


def common_words(scored: DataFrame, most: int) -> pa.Table:
    """Scores of the short words seen most often, at most so many; words seen equally often stay together.

    The driver gets the counts of words by how often they were seen, and then only the words it keeps.
    """
    short = scored.filter(F.length("word") <= COMMON_BYTES)
    sizes = short.groupBy("seen").agg(F.count("*").alias("words")).orderBy(F.desc("seen")).toArrow()
    kept = sizes["seen"].to_numpy()[np.cumsum(sizes["words"].to_numpy()) <= most]
    return short.filter(F.col("seen") >= int(kept[-1])).toArrow() if len(kept) else short.limit(0).toArrow()


def _numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Words as numbers in the order in which they first occur, and the distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    return ids, list(numbers)


def _own_restaurant(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a document, given those before it: the chances of an old and of a new table."""
    place = np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    counts = np.bincount(ids)
    before = np.empty(len(ids), np.int64)
    before[order] = place - np.repeat(np.cumsum(counts) - counts, counts)
    tables = np.concatenate([[0], np.maximum.accumulate(ids)[:-1] + 1])
    new_table = (DOCUMENT_STRENGTH + DOCUMENT_DISCOUNT * tables) / (DOCUMENT_STRENGTH + place)
    return np.where(before > 0, before - DOCUMENT_DISCOUNT, 0) / (DOCUMENT_STRENGTH + place), new_table


def score_documents(
    documents: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text with a model learned from the rows for which `held_out` is false.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for each input
    row, in log10. A null text is an empty one, which has only its end. Repeated rows count and are
    returned as often as they occur. Other columns are ignored, whatever their names.
    """
    source = documents.select(
        F.col(id_column).alias("doc_id"), held_out.alias("held_out"),
        text_or_empty(text_column).alias("text"), F.monotonically_increasing_id().alias("row"),
    )
    vocabulary = keep(
        source.select("held_out", "text")
        .mapInArrow(_count_words, "word binary, trained bigint, seen bigint")
        .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")),
        "vocabulary",
    )
    common = vocabulary.filter("trained > 0").filter(F.length("word") <= COMMON_BYTES)
    classes = WordClasses(bytes(row.word) for row in common.orderBy(
        F.desc("trained"), "word").limit(OWN_CLASSES).select("word").collect())
    contexts = fit_contexts(source.filter(~F.col("held_out")).select("text"), classes)
    scored, train_tokens = score_words(with_customers(vocabulary, classes, contexts.sent_up()))
    shares = np.zeros(CLASSES)
    for own, share in scored.filter("known").groupBy("class").agg(F.sum(F.pow(F.lit(10.0), "model"))).collect():
        shares[own] = share
    common = common_words(scored, COMMON_WORDS)
    values = np.column_stack([common[name].to_numpy().astype(float) for name in ("known", "base", "model", "class")])
    shared = documents.sparkSession.sparkContext.broadcast((
        {word: i for i, word in enumerate(common["word"].to_pylist())},
        # The last row is for words that are not common.
        np.vstack([values, np.zeros(4)]),
        classes, contexts.factors(shares),
    ))

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, values, classes, factors = shared.value
        for batch in batches:
            sums, rare = [], []
            for text in batch.column("text"):
                ids, distinct = _numbered(words_of(text.as_py()))
                codes = np.array([numbers.get(word, -1) for word in distinct])
                is_rare = codes < 0
                of_word = values[codes]
                own_class = of_word[:, 3].astype(np.int64)
                own_class[is_rare] = classes.of([distinct[i] for i in np.flatnonzero(is_rare)])
                old, new = _own_restaurant(ids)
                # What precedes a text is an end, as at its own end.
                before = own_class[np.concatenate((ids[-1:], ids[:-1]))]
                known = np.where(is_rare | (of_word[:, 0] > 0), own_class, NEW_WORD)
                gain = new * factors[before, known[ids]]
                at = np.flatnonzero(is_rare[ids])
                chance = old + gain * (10 ** of_word[:, 2])[ids]
                chance[at] = 1.0
                sums.append([len(ids), *(np.bincount(ids) @ of_word[:, :2]), np.log10(chance).sum()])
                rare.append(([distinct[i] for i in ids[at]], old[at], gain[at],
                             new[at] * factors[before[at], NEW_WORD]))
            sums = np.array(sums, float).reshape(-1, 4).T
            words, *chances = zip(*rare) if rare else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), batch.column("row"),
                 pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]),
                 pa.array(words, pa.list_(pa.binary())),
                 *(pa.array([x.astype(np.float32) for x in own], pa.list_(pa.float32())) for own in chances)],
                ["doc_id", "held_out", "row", "n_tokens", "known", "base", "model", "word", "old",
                 "if_known", "if_new"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    partial = keep(
        source.mapInArrow(add_common, (
            f"doc_id {kind}, held_out boolean, row bigint, n_tokens bigint, known double, "
            "base double, model double, word array<binary>, old array<float>, if_known array<float>, "
            "if_new array<float>"
        )),
        "document-scores",
    )
    # Words that are not common: each occurrence meets its corpus probability here.
    chance = F.expr("old + IF(known, if_known, if_new) * pow(10.0D, model)")
    rare = partial.select("row", F.inline(F.arrays_zip("word", "old", "if_known", "if_new"))).join(
        scored, "word").groupBy("row").agg(
        F.count_if("known").alias("rare_known"), F.sum("base").alias("rare_base"),
        F.sum(F.log10(chance)).alias("rare_model"),
    )
    with_rare = lambda name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
    return partial.drop("word", "old", "if_known", "if_new").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", with_rare("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        with_rare("base").alias("base_score"), with_rare("model").alias("score"),
    )


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document's text is to a model learned from four fifths of the corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"), in_fold("doc_id", 5, 1))
