"""The text operators on small made-up rows, among them null, empty, blank and repeated texts."""

import collections
import hashlib
import math
import os
import random
import re
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import (
    byte_bpe, fingerprints, language, language_model, licenses, mixing, neighbours, quality, queries, repeats, shingle_join,
)
from tallyframe.session import checkpoint_root

WORDS = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in ("n", "r", "st", "lé")]
SCHEMA = "doc_id long, text string, source string, score double, node string, size long"


def prose(seed: int, words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


BASE = prose(1)
TEXTS = [
    BASE, BASE, BASE.replace(" ban ", " new ", 1) + " end", None, "", " \t\n", "One", "one", "漢字" * 400, prose(2, 3000),
    prose(3), prose(4) + " " + BASE[:450] + " " + prose(5), "x" * 1000, "Released under the MIT License.", "!!! ??? 12",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns besides doc_id, text and source have names that operators use themselves."""
    rows = [(i, t, [None, "", "a", "b"][i % 4], 0.5, "n", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x20\x09-\x0D]+", low)


def test_bpe_matches_the_reference_encoder_and_decodes_back(docs):
    ranks = queries.vocabulary()
    known = tiktoken.Encoding("own", pat_str=queries.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_documents(docs, ranks, queries.SPLIT_PATTERN).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_bpe_joins_are_exact_for_any_piece():
    ranks = queries.vocabulary()
    known = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    pairs, draw = byte_bpe.BytePairs(ranks), random.Random(5)
    for _ in range(500):
        piece = "".join(draw.choices("abthe in\n=é漢", k=draw.randrange(1, 90)))
        assert pairs.encode(piece.encode()) == known.encode_ordinary(piece)


@pytest.mark.parametrize("piece", ["=" * 300_001, "a" * 300_001, "ab=" * 70_000, "漢字é" * 20_000], ids=["=", "a", "ab=", "漢"])
def test_bpe_encodes_very_long_pieces(piece):
    ranks = queries.vocabulary()
    known = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    assert byte_bpe.BytePairs(ranks).encode(piece.encode()) == known.encode_ordinary(piece)


def test_repeats_match_brute_force(docs):
    starts = collections.Counter(t[i : i + 400] for t in ((x or "").encode() for x in TEXTS) for i in range(len(t) - 399))
    for row in repeats.without_repeats(docs).collect():
        data = (TEXTS[row.doc_id] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            if starts[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert bytes(row.kept) == np.frombuffer(data, np.uint8)[~gone].tobytes(), row.doc_id
        assert sum(s.stop - s.start for s in row.removed) == gone.sum()


def test_maximal_repeats_match_brute_force():
    draw = random.Random(6)
    for _ in range(200):
        pieces = ["".join(draw.choices("abc", k=draw.randrange(3, 16))).encode() for _ in range(draw.randrange(2, 7))]
        joined, places = b"".join(p + b"|" for p in pieces), collections.defaultdict(list)
        for i in range(len(joined)):
            for j in range(i + 3, joined.index(b"|", i) + 1):
                places[joined[i:j]].append(i)
        known = set()
        for string, found in places.items():
            edges = [[joined[i - 1 : i] for i in found], [joined[i + len(string) :][:1] for i in found]]
            if len(found) > 1 and all(len(set(e)) > 1 or e[0] in (b"", b"|") for e in edges):
                known.add((len(string), *found))
        result = repeats.maximal_repeats(*repeats.suffix_array(pieces, 3), 3)
        assert {(int(size), *sorted(at.tolist())) for size, at in result} == known


def test_large_repeat_groups_give_the_same_spans(docs, monkeypatch):
    usual = {(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "LARGE_GROUP", 1)
    assert {(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()} == usual


def test_repeated_runs_of_words_match_brute_force(spark):
    short = "a bc d ef g hi jk l mn o".split()
    runs = [" ".join(random.Random(seed).choices(short, k=count)) for seed, count in ((1, 51), (2, 50), (3, 90))]
    texts = [f"{prose(20 + i, 30)} {run} {prose(40 + i, 30)}" for i, run in enumerate(runs * 2)]
    texts += [runs[0].upper().replace(" ", "\n "), prose(60, 40) + " " + runs[2][40:], "a " * 120, None, ""]
    words = {i: split(t) for i, t in enumerate(texts)}
    times = collections.Counter(tuple(w[j : j + 51]) for w in words.values() for j in range(len(w) - 50))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    counts = {r.doc_id: r.passage_words for r in repeats.passage_words(table).collect()}
    for row in repeats.without_repeats(table, words=51).collect():
        own = words[row.doc_id]
        gone = {k for j in range(len(own) - 50) if times[tuple(own[j : j + 51])] > 1 for k in range(j, j + 51)}
        assert counts.get(row.doc_id, 0) == len(gone)
        assert split(bytes(row.kept).decode()) == [w for k, w in enumerate(own) if k not in gone], row.doc_id


def test_corpus_loses_long_passages_of_short_words(spark):
    passage = " ".join(random.Random(9).choices(["so", "it", "is", "not", "as", "we", "do"], k=60))
    rows = [(i, f"{prose(70 + i, 40)} {passage}") for i in range(2)] + [(2, prose(80, 40))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = {r.doc_id: r.text.strip() for r in corpus_pipeline.own_text(spark, table, "").collect()}
    assert left == {0: prose(70, 40), 1: prose(71, 40), 2: prose(80, 40)}


def test_corpus_cuts_texts_in_one_python_step(docs):
    """Each Python step of a task has a worker of its own, and workers stay."""
    table = docs.withColumn("n_chars", F.length("text").cast("long"))
    plan = corpus_pipeline.own_text(docs.sparkSession, table, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_cuts_keep_the_replacement_characters_a_text_already_has(spark):
    """The repeated passage starts with the second byte of é, whose first byte is then no text."""
    shared = "©" * 250
    rows = [(0, "own � one é" + shared + " end", "a"), (1, "own two è" + shared + " tail �", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in corpus_pipeline.own_text(spark, table, "").collect()}
    assert left == {0: "own � one end", 1: "own two ètail �"}


@pytest.mark.parametrize("operator, kept", [(repeats.without_repeats, {"spans"}), (shingle_join.near_duplicates, {"survey"})])
def test_only_tables_that_the_result_needs_are_kept(docs, operator, kept):
    root = Path(urlparse(checkpoint_root(docs.sparkSession)).path) / "tallyframe"
    before = set(root.glob("*/*"))
    found = operator(docs)
    assert {table.name for table in set(root.glob("*/*")) - before} == kept
    assert found.count() == len(TEXTS)


def test_near_duplicates_match_brute_force(docs):
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := split(t)) else set() for i, t in enumerate(TEXTS)}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_base_scores_match_counts_and_the_model_is_better(docs):
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 0
    counts = collections.Counter(w for i, t in enumerate(TEXTS) if zlib.crc32(str(i).encode()) % 3 for w in [*split(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for row in language_model.score_documents(docs, learn).collect():
        tokens = [*split(TEXTS[row.doc_id]), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens))
        assert math.isfinite(row.score) and row.score <= 0


@pytest.mark.parametrize("values, most", [
    (np.array([1, 0, 255] * 50), 151),
    (np.array([1, 70_000] * 50), 301),
    (np.arange(1, 100, dtype=np.uint64) << np.uint64(48), 100),
    (np.zeros(9, np.uint32), 10),
    (np.array([2**64 - 1, 0], np.uint64), 17),
])
def test_counts_and_keys_are_sent_in_few_bytes(values, most):
    sent = language_model._planes(values)
    assert len(sent) <= most
    back = language_model._from_planes(sent, values.dtype.type)
    assert back.dtype == values.dtype and back.tolist() == values.tolist()


def test_small_corpora_learn_their_weights(spark, sf, monkeypatch):
    known = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")

    def held_out():
        scored = language_model.score_documents(known, F.col("doc_id") % 5 != 0)
        return scored.where("doc_id % 5 = 0").agg(F.sum("score") / F.sum("n_tokens")).first()[0]

    learned = held_out()
    monkeypatch.setattr(language_model, "_weights", lambda *_: np.full((language_model.BUCKETS, 3), 1 / 3))
    assert learned > held_out() + 0.01


def test_mixture_meets_its_targets(docs):
    rows = mixing.mixture(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert all(r.size == len(split(TEXTS[r.doc_id])) and 0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    words = sum(len(split(r.text)) for r in mixing.mixed_documents(docs).collect())
    assert words == sum(r.taken for r in rows)


def test_fingerprints_tell_alike_from_different(docs):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for i, text in enumerate(TEXTS):
        changed = fingerprints.edited(text or "", TEXTS[(i + 1) % len(TEXTS)] or "")
        assert found[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1
    assert found[9].near_edited > 0.4 > found[9].near_next


def test_neighbours_are_exact_without_slack(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 8)).round(1)
    vectors[100:160] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0"), k=10, slack=1.0, shard_rows=600).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert len(found) == 15
    for q, ids in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        assert ids == [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]


def test_equally_near_vectors_rank_by_their_ids(spark):
    vectors = np.random.default_rng(5).integers(0, 2, size=(1300, 10)).astype(float)
    vectors[:, 0] = 1
    table = spark.createDataFrame([(i * 7 % 1300, vectors[i * 7 % 1300].tolist()) for i in range(1300)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=20, slack=1.0, shard_rows=700).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert len(found) == 26
    for q, ids in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        assert ids == [i for i in np.lexsort((np.arange(1300), -scores)) if i != q][:20]


def test_most_neighbours_are_found_with_the_usual_slack(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    asked = table.where("vec_id % 20 = 0")
    near, exact = (
        {(r.query_id, r.vec_id) for r in neighbours.nearest(table, asked, **slack).collect()} for slack in ({}, {"slack": 1.0})
    )
    assert len(near & exact) >= 0.9 * len(exact)


def test_languages_and_quality_are_learned(spark, sf, docs):
    known = spark.read.parquet(f"{sf}/documents.parquet")
    even = known.where("doc_id % 2 = 0")
    model = language.fit_sample(even, 200)
    right = language.identify(known.where("doc_id % 2 = 1"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == "und" for i in (3, 4, 5, 14)) and found[6].lang_pred != "und"
    labelled = known.join(spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", "quality"), "doc_id")
    judge = quality.fit_sample(labelled.where("doc_id % 2 = 0"))
    scored = quality.score_quality(labelled.where("doc_id % 2 = 1"), judge)
    assert scored.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, judge).collect())


def test_quality_dictionaries_hold_texts_from_the_whole_sample():
    rows = [(f"part{i // 300} {prose(i + 5000 * kind, 20)}", kind) for kind in (0, 1) for i in range(3000)]
    model = quality.fit(rows)
    for dictionary in (model.good, model.bad):
        assert [dictionary.count(b"part%d " % part) for part in range(10)] == [40] * 10


def test_licenses_are_found_where_they_stand(docs):
    (row,) = licenses.scan_licenses(docs).collect()
    assert (row.doc_id, row.license, row.coverage, row.start, row.stop) == (13, "MIT", 1.0, 0, 30)


@pytest.mark.parametrize("name, passage", [
    ("Apache-2.0", "2. Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby "
     "grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, "
     "prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work"),
    ("CC-BY-SA-4.0", "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike "
     "4.0 International Public License (\"Public License\"). To the extent this Public License may be interpreted as a contract, "
     "You are granted the Licensed Rights in consideration of Your acceptance of these terms and conditions"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
     "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any "
     "purpose, including commercial applications, and to alter it and redistribute it freely"),
])
def test_licence_terms_are_found_without_their_notice(name, passage):
    data = np.frombuffer(f"{prose(3)} {passage} {prose(4)}".encode(), np.uint8)
    words = licenses._words(data, np.array([0, len(data)]))[0]
    assert [m[0] for m in licenses.matches(words, licenses.Index(licenses.TEMPLATES), 0.6)] == [name]


def test_each_of_several_licence_notices_in_a_row_is_found(spark):
    notice = "Released under the MIT License."
    found = licenses.scan_licenses(spark.createDataFrame([(1, " ".join([notice] * 3))], "doc_id long, text string")).collect()
    assert [(r.license, r.coverage, r.start, r.stop) for r in found] == [("MIT", 1.0, 32 * i, 32 * i + 30) for i in range(3)]


@pytest.mark.parametrize("operator", [
    repeats.without_repeats, shingle_join.near_duplicates, mixing.mixture, mixing.mixed_documents, licenses.scan_licenses,
    fingerprints.compare_with_edits, lambda d: language_model.score_documents(d, F.lit(True)),
    lambda d: byte_bpe.encode_documents(d, {b"a": 0}, "."),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
