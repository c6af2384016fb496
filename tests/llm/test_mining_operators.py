"""Collocations, largest products and periodic runs against brute-force versions; all texts and vectors are made up."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import collocations, repeats, top_products

WORDS = ["New", "york", "CITY", "hall", "é", "ß", "the", "of", "x y", "don't"]


def phrase_rows() -> list[tuple]:
    r = random.Random(4)
    rows = []
    for i in range(300):
        words = [r.choice(WORDS[4:]) if r.random() < 0.6 else "new York city" if r.random() < 0.7 else f"rare{i}" for _ in range(r.randint(0, 40))]
        text = "".join(w + r.choice([" ", " ", "\t", "  ", ". ", ";", "\n"]) for w in words)
        rows.append((i, text, r.choice(["en", "de", None]), "extra"))
    return rows + [(300, None, "en", None), (301, "", "fr", None), (302, "the of " * 4000, "en", None), rows[5], rows[5], (None, "the of", "en", None)]


def expected_collocations(rows: list[tuple], support: int, top: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals, result = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        around = Counter()
        for p, a in frequent.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        scored = []
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard_bytes", [collocations.SHARD_BYTES, 2000])
def test_collocations(spark, shard_bytes):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(3)
    found = collocations.collocations(docs, support=20, top=15, shard_bytes=shard_bytes)
    expected = expected_collocations(rows, 20, 15)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_phrases_that_share_a_bit_are_counted_apart(spark):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    assert sorted(map(tuple, collocations.collocations(docs, 20, 15, slot_bits=3).collect())) == expected_collocations(rows, 20, 15)


def test_counted_phrases_take_few_bytes():
    r = np.random.default_rng(3)
    words = np.minimum(r.zipf(1.3, (4, 200_000)), 50_000)
    words[2:, ::3] = 0  # pairs among phrases of four words
    phrases = collocations._summed(np.vstack([words, np.ones((1, 200_000), int)]))
    packed = collocations._packed(phrases, 5).to_pylist()
    assert len(packed) == 5 and sum(len(row["packed"]) for row in packed) < 8 * phrases.shape[1]
    parts = [collocations._unpacked(row["packed"], row["phrases"], 5) for row in packed]
    assert sorted(map(tuple, np.hstack(parts).T.tolist())) == sorted(map(tuple, phrases.T.tolist()))
    twice = collocations._summed(np.hstack([*parts, *parts]), 4)
    assert sorted(twice[-1].tolist()) == sorted(2 * n for n in phrases[-1].tolist() if n > 1)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def expected_products(vectors: dict, queries: set, k: int) -> list[tuple]:
    result = []
    for q in queries & set(vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        result += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(result)


@pytest.mark.parametrize("spread, lengths", [(0.05, 0.0), (0.3, 0.3), (2.0, 2.0)])
def test_top_products(spark, spread, lengths):
    r = np.random.default_rng(7)
    centres = r.normal(size=(8, 10))
    vectors = {i: [int(x) for x in np.floor(256 * np.exp(r.normal() * lengths) * (centres[i % 8] + spread * r.normal(size=10)))]
               for i in range(300)}
    vectors |= {i: vectors[50] for i in range(60, 160)} | {7: [0] * 10, 8: [], 9: [5], 10: [3_000_000_000] + [1] * 9}
    rows = [(i, v, 1) for i, v in vectors.items()] + [(50, vectors[50], 2), (400, None, 1), (407, [1, None], 1), (None, [1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, norm int")
    queries = {i for i in range(500) if i % 7 == 0 or i < 11}
    for numbers in (top_products.BUCKET_NUMBERS, 400):
        found = top_products.top_products(table, F.col("vec_id").isin(list(queries)), 5, numbers)
        assert sorted(map(tuple, found.collect())) == expected_products(vectors, queries, 5)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert top_products.top_products(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    few = spark.createDataFrame([(1, [1, 2]), (2, [-3, 4])], schema)
    assert sorted(map(tuple, top_products.top_products(few, F.lit(True)).collect())) == [(1, 1, 2, 5), (2, 1, 1, 5)]


def test_whole_numbers(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan")]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None), (6, [])]
    table = spark.createDataFrame(rows, "id int, v array<float>")
    found = dict(table.select("id", top_products.whole_numbers(F.col("v"))).collect())
    assert found == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}


def expected_runs(words: list, min_length: int) -> list[tuple]:
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_length, 2 * q):
                runs.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in runs.items())


def looped(r: random.Random) -> list[int]:
    n, kinds = r.choice([0, 1, 2, 11, 12, 13, 40, 300]), r.choice([1, 2, 3, 60])
    words = [r.randrange(kinds) for _ in range(n)]
    if n > 20 and r.random() < 0.7:
        start = r.randrange(n)
        period = 1 + (n - start) // r.randint(3, 10)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
    return words


def test_cover_reaches_every_difference():
    differences = Counter((a - b) % repeats.MODULUS for a in repeats.COVER for b in repeats.COVER if a != b)
    assert differences == Counter(range(1, repeats.MODULUS))


def test_common_extensions():
    r = np.random.default_rng(5)
    codes = np.concatenate([r.integers(0, 2, 300), np.tile(r.integers(0, 9, 45), 9), np.zeros(200, int)])
    a, b = r.integers(0, len(codes), (2, 4000))
    a, b = a[a != b], b[a != b]
    text = codes.tolist()
    expected = []
    for x, y in zip(a.tolist(), b.tolist()):
        n = 0
        while max(x, y) + n < len(text) and text[x + n] == text[y + n]:
            n += 1
        expected.append(n)
    assert repeats.CommonExtensions(codes)(a, b).tolist() == expected


def test_periodic_runs(spark):
    r = random.Random(11)
    texts = [[f"w{x}é" for x in looped(r)] for _ in range(200)] + [["a"] * 30000, list("abc") * 9]
    rows = [(i, " \t\n".join(words), "extra") for i, words in enumerate(texts)]
    rows += [(900, None, None), (901, " \n", None), (902, "A a " * 7, None), (None, "x " * 12, None), rows[3], rows[3]]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)
    found = sorted((str(r["doc_id"]), [tuple(run) for run in r["runs"]], r["collapsed"]) for r in repeats.periodic_runs(table).collect())
    expected = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if i == 200 else expected_runs(words, 12)
        repeated = {w for start, length, q in runs for w in range(start + q, start + length)}
        expected.append((str(i), runs, " ".join(w for k, w in enumerate(words) if k not in repeated)))
    assert found == sorted(expected)


def test_grid_in_many_steps(monkeypatch):
    r = random.Random(12)
    texts = [looped(r) for _ in range(60)]
    ends = np.cumsum([len(t) for t in texts])
    codes = np.array(sum(texts, []), np.int64)
    whole = repeats.find_runs(codes, ends, 12)
    monkeypatch.setattr(repeats, "PAIRS_AT_ONCE", 50)
    assert all((a == b).all() for a, b in zip(whole, repeats.find_runs(codes, ends, 12)))


def test_longest_run_is_named(spark):
    rows = [(1, "a b " * 6 + "x " + "c d " * 6), (2, "none here"), (3, None)]
    found = {r["doc_id"]: r for r in repeats.run_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[1])[:6] == (1, 2, 0, 12, 2, 6000)
    assert tuple(found[2])[:6] == (2, 0, None, None, None, None) and found[3]["collapsed_sha256"] == found[2]["runs_sha256"]
    assert repeats.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_mining_a_shard_holds_little_more_than_its_words():
    draw = np.random.default_rng(5)
    words = draw.integers(0, 1 << 62, 4_000_000, dtype=np.uint64)  # made up, all different
    yes = np.ones(len(words), bool)
    tracemalloc.start()
    found = collocations._repeated(collocations._phrases(words, yes, yes, 3), 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(words) - 2 and peak < 2.6 * words.nbytes
    few = np.array([7, 3, 7, 9, 3, 7], np.uint64)
    assert [collocations._repeated(few.copy(), n).tolist() for n in (1, 2, 3, 4, 9)] == [[3, 7, 9], [3, 7], [7], [], []]


def test_a_shard_is_held_once():
    text = "a made up text of short words " * 40
    batches = [pa.record_batch({"lang": ["en"] * 200, "text": [text] * 200}) for _ in range(50)]
    list(collocations._shards(iter(batches[:1]), 1 << 30, named=False))
    tracemalloc.start()
    (hashes, follows, _), = next(collocations._shards(iter(batches), 1 << 30, named=False)).values()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == len(follows) == 50 * 200 * 280 and follows.sum() == len(hashes) - 50 * 200
    assert peak < 1.6 * (hashes.nbytes + follows.nbytes)
