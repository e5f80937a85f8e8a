"""Corpus operators against brute force or exact round trips, on small tables with odd rows."""

import hashlib
import math
import os
import zlib
from collections import Counter
from itertools import combinations, product

import duckdb
import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm import (
    byte_bpe, crf, dart_minhash, exact_dedup, language_model, licenses, mixing, nearest, quality,
    token_files, toxicity,
)
from quoteflow.llm.elias_fano import EliasFano
from quoteflow.llm.labelled import labelled_sample
from quoteflow.llm.tables import in_fold, read_table

PLAIN = " ".join(f"word{i}" for i in range(60))
# Invented texts: copies in another case, a near copy, white space of all kinds, a very long word.
TEXTS = [
    (1, "Some Text"), (2, "some text"), (3, None), (4, ""), (5, PLAIN), (6, PLAIN + " more"),
    (7, "É é"), (8, "a  b \n c\n \n  d \x1c x \x85 z"), (9, "x" * 3000 + " it's 12½ 日本語"), (9, "x" * 3000 + " it's 12½ 日本語"),
    (None, "some text"), (11, "Released under the MIT License.\nMore text. All rights reserved."),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with columns whose names the operators use themselves."""
    schema = "doc_id long, text string, row string, token_ids int, kept int"
    return spark.createDataFrame([(i, t, None, None, None) for i, t in TEXTS], schema)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def test_exact_duplicates_keep_one_row_of_each_text(documents, empty):
    got = exact_dedup.exact_duplicates(documents).toPandas()
    groups = Counter((t or "").translate(str.maketrans("S" + "T", "st")) for _, t in TEXTS)
    assert sorted(got.group_size) == sorted(n for n in groups.values() for _ in range(n))
    assert got.kept.sum() == len(groups) and len(got) == len(TEXTS)
    assert set(got[got.text_sha256 == hashlib.sha256(b"some text").hexdigest()].keep_id) == {2}
    assert exact_dedup.exact_duplicates(empty).count() == 0
    left = exact_dedup.drop_exact_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [2, 4, 5, 6, 7, 8, 9, 11]


def test_exact_duplicates_match_reference_sql(spark, sf):
    got = exact_dedup.exact_duplicates_job(spark, sf).toPandas().sort_values("doc_id")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf}/documents.parquet'")
    wanted = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).df().sort_values("doc_id")
    assert got.values.tolist() == wanted.values.tolist()


def test_byte_bpe_equals_the_rank_library_and_decodes_exactly(documents, empty):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(documents, ranks).withColumn("bytes", byte_bpe.decode(F.col("token_ids"), ranks))
    got = Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist()), bytes(r.bytes)) for r in encoded.collect())
    assert got == Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in TEXTS)
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_byte_bpe_merges_words_of_all_lengths_in_one_python_step(spark, capsys):
    """Made-up words; the longer ones are merged one by one."""
    ranks, random = byte_bpe.read_ranks(byte_bpe.default_ranks_path()), np.random.default_rng(5)
    library = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    words = ["".join(random.choice(list("aeinrstthé日"), size)) for size in [*range(1, 200), 3000] * 3]
    got = byte_bpe.Merges(ranks).encode([word.encode() for word in words])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode_ordinary(word) for word in words]
    table = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    byte_bpe.encode(table, ranks, decoded=True).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "aggregate(" not in plan


def test_elias_fano_round_trip_and_select():
    random = np.random.default_rng(0)
    for count, most in product((0, 1, 7, 2000), (1, 50, 10**9)):
        values = np.sort(random.integers(0, most, count))
        packed = EliasFano.encode(values)
        assert packed.decode().tolist() == values.tolist()
        assert all(packed.select(i) == values[i] for i in range(0, count, 97))
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


def test_token_files_hold_every_document_in_order(spark, documents, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, f"{tmp_path}/files", path, end_id=2)
    got = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, (doc_id, text) in zip(got, sorted(TEXTS, key=lambda x: x[0] or 0), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_near_duplicates_match_all_pairs(spark, sf, documents, empty):
    table = read_table(spark, sf, "documents").toPandas()
    own = {i: set(dart_minhash.shingles(t or "", {})[0].tolist()) for i, t in zip(table.doc_id, table.text)}
    classes = dart_minhash.near_duplicates_job(spark, sf).toPandas().set_index("doc_id").class_id
    for a, b in combinations(own, 2):
        if 0.85 * max(len(own[a]), len(own[b])) <= min(len(own[a]), len(own[b])) > 0:
            if len(own[a] & own[b]) >= 0.85 * len(own[a] | own[b]):
                assert classes[a] == classes[b]
    small = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(documents).collect()}
    assert small[2] == small[1] == 1 and small[6] == small[5] == 5 and small[3] == 3 and small[4] == 4
    assert dart_minhash.near_duplicates(empty).count() == 0


def test_no_member_of_a_large_bucket_loses_its_link(spark, monkeypatch):
    """Made-up signatures: each of 12 outsiders is like a single member of a group of like texts."""
    monkeypatch.setattr(dart_minhash, "BUCKET_PIECE", 10)
    size, random = dart_minhash.COORDINATES, np.random.default_rng(3)
    table = np.tile(random.integers(0, 128, size, np.uint8), (72, 1))
    for i in range(12):
        table[i, : size // 8] = table[60 + i, : size // 8] = 130 + i
        table[60 + i, size // 2 : size // 2 + size // 8] = 150 + i
    rows = [(i, [7], row.tobytes()) for i, row in enumerate(table)]
    singles = spark.createDataFrame(rows, "doc_id long, bands array<long>, signature binary")
    labels = dart_minhash.component_labels(dart_minhash._bucket_links(singles).filter("group IS NULL")).collect()
    assert {r.node: r.label for r in labels} == dict.fromkeys(range(72), 0)


def test_pairs_near_the_limit_are_decided_by_their_shingles(spark):
    """Made-up texts in pairs that share 77 to 82 hundredths of their shingles."""
    rows, wanted = [], {}
    for i in range(140):
        own = [f"w{i}x{j}" for j in range(204)]
        changed = own[: 179 + i % 7] + [f"v{i}x{j}" for j in range(25 - i % 7)]
        rows += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(changed))]
        a, b = (set(zip(*(x[j:] for j in range(5)))) for x in (own, changed))
        wanted[2 * i + 1] = 2 * i if len(a & b) >= 0.8 * len(a | b) else 2 * i + 1
    assert len({own % 2 for own in wanted.values()}) == 2
    got = dart_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got if r.doc_id % 2} == wanted


def test_chain_marginals_equal_enumeration():
    random, stay = np.random.default_rng(1), np.array([0.7, -1.3])
    lengths, wanted = [4, 1, 6], []
    scores = random.normal(size=sum(lengths)) * 2
    first = np.isin(np.arange(len(scores)), np.cumsum([0, *lengths[:-1]]))
    for start, size in zip(np.cumsum([0, *lengths[:-1]]), lengths, strict=True):
        weights = {y: math.exp(sum(s for s, on in zip(scores[start:], y) if on)
                               + sum(stay[b] for a, b in zip(y, y[1:]) if a == b))
                   for y in product((0, 1), repeat=size)}
        wanted += [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(size)]
    assert np.allclose(crf.Chain(np.zeros(1), stay).marginals(scores, first), wanted)


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_documents(spark, sf, label):
    job = quality.quality_job if label == "quality" else toxicity.toxicity_job
    got = job(spark, sf).join(read_table(spark, sf, "labels"), "doc_id").filter("held_out").toPandas()
    assert got.score.between(0, 1).all()
    assert (got.predicted == got[label]).mean() > 0.9


def test_classifiers_without_labels_or_text(spark, documents):
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(labelled_sample(documents, labels, "toxic", F.lit(True)))
    assert [s < 0.01 for s, _ in model.verdicts(["", "text"], {})] == [True, True]
    unlabelled = quality.fit_quality(pd.DataFrame({"text": [], "label": []}))
    assert unlabelled.scores(["", "text\n"]).tolist() == [0.5, 0.5]


def test_language_model_counts_and_beats_single_words(spark, documents, empty, sf):
    texts = dict(zip(*read_table(spark, sf, "documents").toPandas()[["doc_id", "text"]].values.T))
    got = language_model.language_model_job(spark, sf).toPandas()
    words = {i: language_model.words_of(t or "") for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    base = {i: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
            for i, own in words.items()}
    assert np.allclose(got.base_score, got.doc_id.map(base))
    assert got[got.held_out].score.sum() > got[got.held_out].base_score.sum()
    assert language_model.score_documents(documents, in_fold("doc_id", 5, 1)).count() == len(TEXTS)
    assert language_model.score_documents(empty, in_fold("doc_id", 5, 1)).count() == 0


@pytest.mark.parametrize("common", [0, 3])
def test_scores_do_not_depend_on_which_words_are_common(documents, monkeypatch, common):
    wanted = language_model.score_documents(documents, in_fold("doc_id", 5, 1)).toPandas()
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    got = language_model.score_documents(documents, in_fold("doc_id", 5, 1)).toPandas()
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    got, wanted = (x[columns].sort_values(columns[:3]).to_numpy(float) for x in (got, wanted))
    assert np.allclose(got, wanted, atol=1e-4, equal_nan=True)


def test_nearest_finds_the_exact_neighbours_of_most_queries(spark, sf):
    got = nearest.nearest_job(spark, sf).toPandas().groupby("query_id").vec_id.apply(set)
    table = read_table(spark, sf, "embeddings").toPandas()
    units = np.array(table.embedding.tolist(), float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = []
    for query, own in got.items():
        order = np.argsort(-(units @ units[table.vec_id == query][0]))
        found.append(len(own & set(table.vec_id[order[1:6]])) / 5)
    assert np.mean(found) >= 0.9


def test_nearest_leaves_unusable_vectors_out_and_breaks_ties_by_id(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (1, [2.0, 0.0]), (4, [0.0, 0.0]), (5, None),
            (6, [float("nan"), 1.0]), (7, [1.0, None]), (8, [0.0, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (3, 1.0), (8, 0.0)]
    assert nearest.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_nearest_goes_on_from_a_small_leaf(spark):
    tree = nearest.Tree(nearest.Node(np.eye(2), [0, 1]), 2)
    rows = [(i, [1.0, i / 100]) for i in range(10)] + [(10, [0.0, 1.0]), (11, [0.1, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = nearest._search(tree, table, table.filter("vec_id = 10"), 5, 1).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [11, 9, 8, 7, 6]


def test_mixture_gives_shortages_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "domain string, lang string, n_tokens long")
    got = mixing.leaf_targets(leaves, ("domain", "lang"), {}, 400 / 2010, 1).collect()
    assert {(r.domain, r.lang): r.target for r in got} == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    got = mixing.leaf_targets(leaves, ("domain", "lang"), {"domain": {"a": 3.0}}, 1800 / 2010, 1).collect()
    assert {(r.domain, r.lang): r.target for r in got} == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 790}


def test_mixture_takes_whole_epochs_and_a_prefix(spark, empty):
    rows = [(i, "s" if i < 20 else None, 10) for i in range(60)] + [(99, "s", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    got = mixing.mixture(table, ("source",), {"source": {"s": 1.0}}, max_epochs=2).toPandas()
    taken = got.groupby("source").n_tokens.sum()
    assert taken["s"] == taken[""] == 300
    assert got[got.source == "s"].groupby("doc_id").epoch.max().value_counts().to_dict() == {1: 10, 2: 10}
    assert mixing.mixture(table.limit(0), ("source",)).count() == 0


def test_licence_notices_are_found_with_their_differences(documents):
    scanner = licenses.Scanner(licenses.NOTICES)
    found = scanner.scan("Intro.\nLicensed under the Apache License, Version 1.1. Then text.")
    assert [(x["license"], x["missing"], x["added"]) for x in found] == [("Apache-1.1", ["2.0"], ["1.1"])]
    assert scanner.scan("A driving licence is needed here.") == scanner.scan("") == []
    rows = documents.select("doc_id", F.explode(licenses.find_notices(F.coalesce("text", F.lit(""))))).collect()
    assert [(r.doc_id, r.col.license) for r in rows] == [(11, "MIT"), (11, "proprietary")]


@pytest.mark.parametrize("notice, wanted", [
    ("Licensed under the MIT License.", "MIT"), ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("Apache License 2.0", "Apache-2.0"), ("SPDX-License-Identifier: MIT", "MIT"),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("under version 2 of the GNU General Public License", "GPL-2.0"), ("licensed under the GPL", "GPL"),
    ("Mozilla Public License 1.0", "MPL-1.0"), ("released under GPL version 4", "GPL-4.0"), ("BSD-4-Clause license", "BSD-4-Clause"),
    ("released under the BSD license", "BSD"), ("the 3-clause BSD license", "BSD-3-Clause"),
    ("GNU Lesser General Public License v3", "LGPL-3.0"), ("made at MIT, released under Apache 1.0", "Apache-1.0"),
    ("CC BY-NC-SA 4.0 license", "CC-BY-NC-SA-4.0"), ("Licensed under the GNU GPL v2.", "GPL-2.0"),
])
def test_licences_are_told_by_name_and_version(notice, wanted):
    assert [x["license"] for x in licenses.Scanner(licenses.NOTICES).scan(notice)] == [wanted]


def test_licence_texts_and_headers_are_found_whole():
    scanner = licenses.Scanner(licenses.NOTICES)
    for name, text in licenses.licence_texts().items():
        lines = "\n".join(f" * {line}" for line in text.splitlines())
        found = scanner.scan(f"Copyright Some Body. All rights reserved.\n\n{lines}\nint main() {{}}")
        assert [(x["license"], x["coverage"], x["added"]) for x in found] == [(name.split(".header")[0], 1, [])]
    assert scanner.scan("They studied at MIT. License plates are blue.") == []


def test_wrapped_notices_and_several_licences_in_a_sentence():
    scanner = licenses.Scanner(licenses.NOTICES)
    for text, wanted in [
        ("# Licensed under the Apache License,\n# Version 2.0", ["Apache-2.0"]),
        ("Released under the MIT License and the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)", ["MIT", "GPL-2.0"]),
    ]:
        found = scanner.scan(text)
        assert [x["license"] for x in found] == wanted
        assert found[-1]["end"] >= text.rindex("2.0") + 3
