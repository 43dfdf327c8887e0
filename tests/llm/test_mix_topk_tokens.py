"""Source mixing, exact top-k search and token counts on small made-up rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tallyho.llm import mixing, token_counts, topk


def assert_within_one_block(slots, share):
    for done, slot in enumerate(slots):
        assert abs(done - slot * share) < 1 and abs(done + 1 - (slot + 1) * share) < 1


def test_every_source_stays_within_one_block_of_its_share():
    many = {"hot": 31.6} | {str(i): 1 + i % 7 / 10 for i in range(2000)}
    for weights in ({"a": 5, "b": 3, "c": 1.5, "d": 0.2}, {"a": 1}, {str(i): i + 1 for i in range(40)}, many):
        total = sum(weights.values())
        slots = mixing.block_slots(weights, {s: int(w / total * 50_000) + 1 for s, w in weights.items()})
        assert sorted(x for at in slots.values() for x in at) == list(range(sum(map(len, slots.values()))))
        last = min(at[-1] for at in slots.values())
        for source, at in slots.items():
            assert_within_one_block(at[at <= last], weights[source] / total)


def test_mix_follows_the_given_weights_for_many_blocks_and_many_sources(spark):
    thirds = {"a": 1, "b": 1, "c": 1}
    many = {"hot": 1100} | {f"s{i}": 1 for i in range(1100)}
    for weights, sizes in ((thirds, dict.fromkeys(thirds, 6000)), (many, {s: 3 * w for s, w in many.items()})):
        sources = [s for s, n in sizes.items() for _ in range(n)]
        docs = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
        slots = {}
        for r in mixing.mix_sources(docs, weights, block_docs=1).where("on_target").orderBy("slot").collect():
            slots.setdefault(r.source, []).append(r.slot)
        assert sum(map(len, slots.values())) > len(sources) / 2
        for source, at in slots.items():
            assert_within_one_block(at, weights[source] / sum(weights.values()))


def test_sources_without_a_weight_follow_the_mix(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3]) for i in range(300)], "doc_id long, source string")
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 2}, block_docs=10).collect()
    assert len({(r.slot, r.place) for r in mixed}) == 300
    assert {r.slot for r in mixed if r.source == "c"} == set(range(20, 30))
    assert not any(r.on_target for r in mixed if r.source == "c")


def test_mix_keeps_all_rows_and_the_target_shares(spark):
    rows = [(i, "hot" if i % 3 else None, "text", 7) for i in range(9000)] + [(9000 + i, "cold", None, 7) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    mixed = mixing.mix_sources(docs, {"hot": 2, None: 1, "cold": 1}, block_docs=10).collect()
    assert sorted(r.doc_id for r in mixed) == [r[0] for r in rows]
    assert len({(r.slot, r.place) for r in mixed}) == len(rows)
    blocks = sorted({(r.slot, r.source or "") for r in mixed if r.on_target})
    assert [s for s, _ in blocks] == list(range(len(blocks)))
    for n in range(1, len(blocks)):
        assert abs(sum(s == "hot" for _, s in blocks[:n]) - n / 2) < 1
    assert mixing.mix_sources(docs.where("doc_id < 0")).collect() == []


def test_top_products_match_brute_force(spark):
    pick = random.Random(2)
    rows = [(i, [pick.choice([-1.5, 0.25, 0.3, 2.0]) for _ in range(3)], "x") for i in range(300)]
    odd = [(300, None, "x"), (310, [1.0, None, 2.0], "x"), (320, [1.0, float("nan"), 2.0], "x"), (330, [float("inf"), 0.0, 0.0], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(4)
    found = topk.top_products(vectors, F.col("vec_id") % 10 == 0, k=7, query_block=8).collect()
    whole = {i: [int(1024 * x // 1) for x in v] for i, v, _ in rows}
    expected = set()
    for q in range(0, 300, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in found} == expected
    assert len(topk.top_products(vectors.where("vec_id < 3"), F.col("vec_id") == 0).collect()) == 2
    assert topk.top_products(vectors.where("vec_id < 0"), F.lit(True)).collect() == []


def test_ties_repeated_ids_and_several_blocks(spark):
    rows = [(i, [1.0, 0.5]) for i in range(3000)] + [(7, [2.0, 0.0]), (None, [9.0, 9.0]), (5000, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_products(vectors, F.col("vec_id").isin(7, 9, 11), k=3, query_block=1).collect()
    got = {q: [(r.rank, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (7, 9, 11)}
    assert got == {7: [(1, 0), (2, 1), (3, 2)], 9: [(1, 7), (2, 0), (3, 1)], 11: [(1, 7), (2, 0), (3, 1)]}
    assert topk.top_products(vectors, F.lit(False)).collect() == []


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_counts_after_any_edits_equal_those_of_the_new_text(rank_file):
    with open(rank_file, "rb") as f:
        encoding = token_counts.load_encoding(f.read())

    def count(text):
        return len(encoding.encode_ordinary(text))

    pick = random.Random(8)
    signs = ["ab", " ", " ", "7", "é", "!", "\n", "it's", "ß "]
    for _ in range(300):
        text = "".join(pick.choice(signs) for _ in range(pick.randrange(4000)))
        tree = token_counts.TokenTree(text, count)
        assert tree.n_tokens == count(text)
        for _ in range(4):
            start = pick.randrange(len(text) + 1)
            stop = min(len(text), start + pick.choice([0, 1, 3, 900]))
            new = "".join(pick.choice(signs) for _ in range(pick.randrange(4)))
            text = text[:start] + new + text[stop:]
            tree.replace(start, stop, new)
            assert "".join(tree.pieces) == text and tree.n_tokens == count(text)


def test_masking_counts(spark, rank_file):
    # The address and the number are made up for this test.
    rows = [(1, "Write to jo.doe@example.org or call +1 (555) 010-9999 now. " * 40), (2, None), (3, ""), (4, "clean " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in token_counts.count_tokens(token_counts.mask_edits(docs), rank_file).collect()}
    with open(rank_file, "rb") as f:
        encoding = token_counts.load_encoding(f.read())
    for i, text in rows:
        masked = token_counts.PERSONAL_DATA.sub(token_counts.MASK, text or "")
        assert found[i].n_tokens == len(encoding.encode_ordinary(text or ""))
        assert found[i].n_tokens_after == len(encoding.encode_ordinary(masked))
    assert found[4].n_chars_encoded_again == 0
