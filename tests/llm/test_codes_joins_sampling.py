"""Vector codes, the similarity join and target resampling against brute force on made-up rows."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyho.llm import id_filter, resampling, set_joins, vector_codes


def plain_codes(vectors, parts, entries, rounds):
    kept = [(i, v) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    cut = [[[math.floor(x * 256) for x in v[k::1][:len(v) // parts]] for k in range(0, len(v), len(v) // parts)] for _, v in kept]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for row in cut:
                members.setdefault(nearest(p, row[p])[1], []).append(row[p])
            for e, group in members.items():
                books[p][e] = [sum(x) // len(group) for x in zip(*group)]
    found = []
    for (i, _), row in zip(kept, cut):
        best = [nearest(p, row[p]) for p in range(parts)]
        found.append((i, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best)))
    return found, books


def test_codes_equal_plain_rounds_with_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)], "x", "clash") for i in range(300)]
    rows += [(7, rows[7][1], "again", "clash"), (8, rows[9][1], None, None), (None, rows[3][1], None, "clash")]
    rows += [(900, None, "x", "c"), (901, [], "x", "c"), (902, [math.nan] * 8, "x", "c"), (903, [None] * 8, "x", "c"),
             (904, [math.inf] * 8, "x", "c")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, part string")
    got = vector_codes.compress_vectors(df, parts=4, entries=16, rounds=3, keep=("label",))
    want, books = plain_codes([r[:2] for r in rows], 4, 16, 3)
    assert sorted(map(repr, got.rows.select("vec_id", "code", "error").collect())) == sorted(
        f"Row(vec_id={i}, code='{c}', error={e})" for i, c, e in want)
    assert got.codebooks.tolist() == books
    assert sorted(r.label or "" for r in got.rows.where("vec_id = 7").collect()) == ["again", "x"]


def test_an_empty_table_has_no_codes(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_codes.compress_vectors(empty).rows.collect() == []


def plain_components(rows, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().translate(
            bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    least = [i for i, _ in rows]
    while True:
        before = list(least)
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, least))


def joined(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS digest", "'x' AS runs", "text AS n")
    return sorted(map(tuple, set_joins.linked_components(docs).collect()))


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = rng.choices(vocabulary, k=30)
    rows = []
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.randrange(6, 120))
        for _ in range(rng.choice([1, 2, 9, 25])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((" ".join(words + (shared if group % 3 == 0 else []))))
    # A chain: neighbours are similar enough, its ends are not.
    chain = rng.choices(vocabulary, k=80)
    rows += [" ".join(chain[k * 3:k * 3 + 60]) for k in range(6)]
    rows += [None, "", "  \t\n", "One", "one", "one two", "ONE  two", "a b c d", "a b c d e", "a b c d e", "é " * 3000, "é " * 2999]
    rng.shuffle(rows)
    rows = [(i * 3, text) for i, text in enumerate(rows)]
    assert joined(spark, rows) == plain_components(rows)


def test_repeated_ids_and_an_empty_table_are_joined(spark):
    text = "the same seven words in every text"
    rows = [(5, text), (5, text), (2, text), (5, "others"), (9, "others"), (None, text)]
    assert joined(spark, rows) == [(2, 3, 2), (5, 1, 5), (5, 3, 2), (5, 3, 2), (9, 1, 5)]
    assert joined(spark, []) == []


def test_texts_below_the_similarity_are_ruled_out_before_their_runs_are_compared(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(700)]
    # Made-up texts: each has its own last sixth, so any two have a similarity of about 0.7.
    rows = [(i, " ".join(base[:580] + [f"own{i}x{k}" for k in range(120)])) for i in range(12)]
    compared, verified = [], set_joins._verified
    monkeypatch.setattr(set_joins, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    assert joined(spark, rows) == [(i, 696, i) for i in range(12)]
    assert sum(compared) == 0


@pytest.mark.parametrize("rows_of", [
    lambda: set_joins._common_rows(5), lambda: set_joins._signed_rows(5, 80, np.zeros(0, dtype=np.uint64)),
    lambda: set_joins._run_lists(5)])
@pytest.mark.parametrize("n_texts, n_words", [(10_000, 1), (4_000, 300)])
def test_hashing_a_batch_of_texts_takes_little_memory(rows_of, n_texts, n_words):
    texts = [" ".join(f"w{i * k % 9973}" for k in range(1, n_words + 1)) for i in range(n_texts)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n_texts)), "text": texts})
    tracemalloc.start()
    try:
        for _ in rows_of()(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()


def test_one_of_equal_texts_in_a_batch_leads():
    n = 3 * set_joins.CHUNK_TEXTS
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": [f"text {i % 7}" for i in range(n)]})
    signed = set_joins._signed_rows(5, 80, np.zeros(0, dtype=np.uint64))(iter([batch]))
    assert [i for rows in signed for i, leads in zip(*(rows.column(x).to_pylist() for x in ("doc_id", "leads"))) if leads] == list(range(7))


def test_id_filter_keeps_all_wanted_rows(spark):
    rows = spark.range(20000).withColumnRenamed("id", "k")
    left = {r.k for r in id_filter.probably_among(rows, "k", rows.where("k % 100 = 0")).collect()}
    assert left >= set(range(0, 20000, 100)) and len(left) < 400
    assert id_filter.probably_among(rows, "k", rows.limit(0)).count() == 0


def test_hash_equals_the_published_function():
    rng = random.Random(3)
    parts = [rng.randbytes(rng.randrange(1, 100)) for _ in range(2000)]
    end = np.cumsum([len(p) for p in parts])
    found = resampling.xxhash64(np.frombuffer(b"".join(parts), dtype=np.uint8), end - [len(p) for p in parts], end)
    assert found.tolist() == [xxhash.xxh64_intdigest(p) for p in parts]


def plain_sample(docs, target, longest, buckets, least_words, percent, seed):
    def runs(text):
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def counts(texts):
        return Counter(zlib.crc32(r.encode()) % buckets for t in texts for r in runs(t)[1])

    s, t = counts(x for _, x in docs), counts(target)
    s_all, t_all = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        words, features = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets))))
                 for b in (zlib.crc32(f.encode()) % buckets for f in features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_equals_plain_weights_and_ranks(spark, longest):
    rng = random.Random(8)
    words = ["Alpha", "beta-2", "größe", "x", "L'été", "delta", "7up", "…", "a" * 50]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "beta " * 40_000)]
    target = ["beta delta x", None, "7up 7up größe"]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' AS score", "0 AS part")
    got = resampling.resample_to_target(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=30,
                                        longest=longest, buckets=50, seed=7)
    assert sorted(map(tuple, got.collect())) == plain_sample(docs, target, longest, 50, 20, 30, 7)


def test_sampling_takes_repeated_and_missing_ids_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    none = docs.where("doc_id = 99")
    got = resampling.resample_to_target(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
    assert resampling.resample_to_target(none, docs).collect() == []
