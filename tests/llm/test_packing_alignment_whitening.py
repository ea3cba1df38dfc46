"""Packing, token alignment and whitening against plain versions, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tallyframe.llm import alignment, packing, queries, whitening

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [
    "the cat sat on the mat", "the cat", "the cat", None, "", " ", "\n\n a\n b  ", "foo ", "  x", "漢字 漢字é", "a▁b",
    "a" * 5000, "=" * 999 + " ok", "<unk> <s> <0x41> <|endoftext|>", "\0x", "é   z", "x\x1c y !\x1c", "😀 👨‍👩‍👧 x",
    " ".join(random.Random(1).choices(["ban", "Delta", "12", "lé,"], k=9000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns besides doc_id and text have names that the operators use themselves."""
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, pairs string, sequence_id int").repartition(2)


def encoder():
    found = tokenizers.Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_packed_pieces_hold_each_id_once_in_full_windows(docs):
    pieces = packing.pack_documents(docs, queries.vocabulary(), queries.SPLIT_PATTERN, end=1, size=256)
    rows, wanted = pieces.collect(), encoder()
    for i, text in enumerate(TEXTS):
        ids = [*wanted.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [n for r in own for n in r.ids] == ids
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        for r in own:
            assert (r.length, r.doc_tokens) == (len(r.ids), len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    windows = collections.defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append(r)
    for parts in windows.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
    lengths = [sum(r.length for r in parts) for parts in windows.values()]
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)
    assert lengths.count(256) > 0.8 * len(lengths)
    whole = {r.sequence_id: r.ids for r in packing.sequences(pieces).collect()}
    assert whole == {k: [n for r in parts for n in r.ids] for k, parts in windows.items()}


def test_each_document_goes_where_the_sum_of_squares_is_smallest(monkeypatch):
    draw, packer, open_windows = random.Random(2), packing.Packer(16), collections.Counter()
    for _ in range(2000):
        length = draw.randrange(1, 16)

        def after(level):
            counts = open_windows.copy()
            counts[level] -= 1
            counts[level + length] += 1
            return sum(n * n for at, n in counts.items() if 0 < at < 16)

        possible = [at for at in range(17 - length) if at == 0 or open_windows[at]]
        level = packer._level(length)
        assert level in possible and after(level) == min(map(after, possible))
        open_windows[level] -= 1
        open_windows[level + length] += 1
        packer.add(0, np.zeros(length, "<u4"))
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 3)
    for _ in range(200):
        packer.add(0, np.zeros(9, "<u4"))
        assert packer._counts.sum() <= 3


def aligned_by_hand(text, first, second, a_bytes, b_bytes):
    """Groups of both libraries' tokens of the whole text, or none."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    if not b"".join(a_bytes[i] for i in a) == (" " + text).encode() == b"".join(b_bytes[i] for i in b):
        return []
    groups, left, right = [([], [])], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if left <= right:
            groups[-1][0].append(a.pop())
            left += len(a_bytes[groups[-1][0][-1]])
        else:
            groups[-1][1].append(b.pop())
            right += len(b_bytes[groups[-1][1][-1]])
        if left == right:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("common", [100_000, 3, 0])
def test_alignment_matches_whole_texts_compared_by_hand(docs, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)
    ranks, model = queries.vocabulary(), (FOLDER / "piece_bpe_32k.model").read_bytes()
    a_bytes, b_bytes = alignment.ByteTokens(ranks, queries.SPLIT_PATTERN).tokens, alignment.PieceTokens(model).tokens
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    groups = [aligned_by_hand(t, encoder(), second, a_bytes, b_bytes) for t in TEXTS]
    links = [collections.Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    count = collections.Counter(pair for found in links for pair in found)
    best = collections.defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    rows = alignment.align_documents(docs, ranks, queries.SPLIT_PATTERN, model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        found, linked = groups[r.doc_id], links[r.doc_id]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if found else "")
        assert r.n_links == sum(linked.values())
        assert r.count_sum == sum(n * count[pair] for pair, n in linked.items())
        assert r.n_best == sum(n for (a, b), n in linked.items() if count[a, b] == best[a])


def test_pairs_of_ids_count_their_documents(docs):
    ranks, model = queries.vocabulary(), (FOLDER / "piece_bpe_32k.model").read_bytes()
    pairs = alignment.id_pairs(docs.where("doc_id < 3"), ranks, queries.SPLIT_PATTERN, model).collect()
    cat = encoder().encode(" cat", add_special_tokens=False).ids[0]
    assert [(r.documents, r.best) for r in pairs if r.a_id == cat] == [(3, True)]


VECTORS = [
    *np.random.default_rng(4).normal(size=(300, 12)).astype(np.float32).tolist(),
    [1.0] * 12, [1.0] * 12, None, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [], [1.0] * 5,
]


def test_whitening_matches_a_direct_decomposition(spark):
    rows = [(i, v, "x", 1.0) for i, v in enumerate(VECTORS)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, place string, deviation double")
    vectors = whitening.usable(table.repartition(3))
    model = whitening.fit(vectors, components=5)
    x = np.floor(1024 * np.array(VECTORS[:302], np.float32).astype(float)) + 100_000
    variances, components = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, variances[::-1][:5], rtol=1e-10)
    assert np.isclose(model.total, variances.sum(), rtol=1e-12)
    found = {r.vec_id: r for r in whitening.whiten(vectors, model).collect()}
    assert sorted(found) == list(range(302))
    white = np.array([found[i].whitened for i in range(302)])
    wanted = (x - x.mean(axis=0)) @ components[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    assert np.allclose(white * np.sign((white * wanted).sum(axis=0)), wanted, atol=1e-8)
    whole = x.astype(int).astype(object)
    exact = ((302 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(found[i].deviation) for i in range(302)] == exact.tolist()
    assert whitening.identity_error(vectors, model) < 1e-10


def test_whitening_without_rows_or_variance(spark):
    table = spark.createDataFrame([(1, [3.0, 4.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    model = whitening.fit(whitening.usable(table))
    assert [(int(r.deviation), r.whitened) for r in whitening.whiten(table, model).collect()] == [(0, []), (0, [])]
    assert whitening.fit(whitening.usable(table.where("false"))) is None


def test_deviations_stay_exact_beyond_64_bits():
    block = np.array([[float(1 << 50), 0.0], [0.0, 0.0]])
    sums = [1 << 50, 0]
    assert [int(x.as_py()) for x in whitening._deviations(block, 2, sums)] == [1 << 100, 1 << 100]


def test_equal_variances_are_all_found():
    """One-hot rows have equal variances in all directions but one."""
    x = np.repeat(np.eye(9), 4, axis=0)
    x = x - x.mean(axis=0)

    def product(w, earlier):
        u = x @ w
        return np.append((x @ earlier).T @ u, u @ u), x.T @ u

    values, found = whitening.bidiagonalise(product, 9, 8, float(np.linalg.norm(x)))
    assert np.allclose(values, 2.0) and np.allclose(found @ found.T, np.eye(8))


@pytest.mark.parametrize("query", [queries.packed_documents, queries.aligned_tokens, queries.whitened_embeddings])
def test_queries_over_empty_tables(spark, tmp_path, query):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_whitened_rows_of_a_table(spark, sf):
    found = queries.whitened_embeddings(spark, sf)
    rows = found.groupBy("component").agg(F.count("*"), F.var_pop("whitened"), F.max("explained"), F.max("identity_error"))
    rows = sorted(map(tuple, rows.collect()))
    assert [r[:2] for r in rows] == [(i, 500) for i in range(1, 9)]
    assert np.allclose([r[2] for r in rows], 1) and max(r[4] for r in rows) < 1e-4
    assert [r[3] for r in rows] == sorted((r[3] for r in rows), reverse=True)
