"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyho.llm import containment, language, markov, near_copies, quality, substrings, toxicity

DOCS = "doc_id long, text string, lang string, source string, places int, n_words string"


def prose(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


def frame(spark, texts, parts=3):
    rows = [(i, t, None, "a", 1, "x") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(parts)


@pytest.fixture(scope="module")
def copied():
    passage, long_text = prose(1, 30), prose(2, 3000)
    return [
        (5, prose(3, 50) + "\n\t" + passage + "  " + prose(4, 20)), (2, passage), (9, passage + " " + passage),
        (7, long_text), (8, long_text[:9000]), (1, None), (3, ""), (4, " \n "), (6, "one two"), (10, "one two"),
        (11, "same " * 40), (12, "same " * 30), (13, "é" * 300), (14, " ".join(passage.split()[3:15])), (15, " ".join(passage.split()[3:16])),
    ]


def removed_by_hand(texts, size):
    words = {i: (t or "").split() for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = [x for k, x in enumerate(w) if k not in gone]
    return out


@pytest.mark.parametrize("size", [5, 13, 20])
def test_repeated_passages_match_brute_force(spark, copied, size):
    result = substrings.remove_repeated_passages(frame(spark, copied), size).collect()
    kept = removed_by_hand(copied, size)
    assert {r.doc_id: (r.text or "").split() for r in result} == kept
    sizes = {i: len((t or "").split()) for i, t in copied}
    assert all(r.n_words == sizes[r.doc_id] and r.n_removed == r.n_words - len(kept[r.doc_id]) for r in result)
    assert [r.text for r in result if r.doc_id == 1] == [None]


def test_repeated_passages_keep_white_space_and_repeated_rows(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    docs = frame(spark, [(1, passage), (2, f"a\tb  {passage}\nc"), (2, f"a\tb  {passage}\nc"), (None, passage)])
    found = Counter((r.doc_id, r.text) for r in substrings.remove_repeated_passages(docs).collect())
    assert found == {(1, passage): 1, (2, "a\tb  c"): 2, (None, passage): 1}


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_copy_classes_are_the_components_of_similar_bags(spark):
    pick, texts = random.Random(5), []
    for group in range(6):
        words = prose(group + 50, 200, 5000).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(200)] = f"new{pick.random()}"
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), "ab cd", "ab cd", "", "  ", None, None, "x " * 500, "x " * 499, "x " * 200]
    texts = list(enumerate(texts))
    leader = {i: i for i, _ in texts}

    def top(i):
        while leader[i] != i:
            i = leader[i]
        return i

    bags = {i: bag(t) for i, t in texts}
    for a, b in itertools.combinations(bags, 2):
        either = sum((bags[a] | bags[b]).values())
        if either and sum((bags[a] & bags[b]).values()) >= 0.8 * either:
            low, high = sorted((top(a), top(b)))
            leader[high] = low
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(frame(spark, texts)).collect()}
    assert found == {i: top(i) for i in leader}


def test_a_chain_of_edits_is_one_class(spark, monkeypatch):
    """Only neighbours are similar, so no leader of a band reaches the whole chain."""
    monkeypatch.setattr(near_copies, "MEMBERS_PER_TASK", 3)
    words, chain = prose(90, 200, 5000).split(), []
    for step in range(25):
        chain.append((step, " ".join(words)))
        for k in range(3):
            words[(step * 3 + k) * 7 % 200] = f"new{step}-{k}"
    apart = [(100 + i, prose(91 + i, 200, 5000)) for i in range(3)]
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(frame(spark, chain + apart)).collect()}
    assert found == {i: 0 for i, _ in chain} | {i: i for i, _ in apart}


def test_parities_differ_in_no_more_cells_than_items():
    import numpy as np

    items = near_copies.mix(np.arange(900, dtype=np.uint64)).astype(np.uint32)
    texts = np.repeat([0, 1], [800, 850])
    left, right = near_copies._parities(texts, np.concatenate([items[:800], items[50:]]), 2)
    assert 100 <= np.bitwise_count((left ^ right).view(np.uint64)).sum() <= 150


def test_signature_components_agree_as_often_as_the_bags_overlap():
    import numpy as np

    ids = near_copies.mix(np.arange(1, 401, dtype=np.uint64)) & near_copies._ID_MASK
    left, right = np.arange(400) % 5 + 1, np.arange(400) % 3 + 1
    texts = np.repeat([0, 1], 400)
    rows = near_copies.bag_signatures(texts, np.tile(ids, 2), np.concatenate([left, right]), 2, 4096)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((rows[0] == rows[1]).mean() - expected) < 0.03


def test_test_items_are_found_by_containment(spark):
    item, other = prose(21, 40), prose(22, 12)
    edited = item.split()
    edited[20] = "changed"
    half = " ".join(item.split()[:20])
    docs = frame(spark, [(1, prose(23, 3000) + " " + item + "\n" + prose(24, 900)), (2, " ".join(edited)), (3, half),
                         (4, None), (5, ""), (6, other.upper()), (7, "one two three"), (8, prose(25, 300))])
    items = spark.createDataFrame([(1, item, 0), (2, other, 0), (3, "one two three", 0), (4, None, 0), (5, "", 0), (1, item, 0)],
                                  "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id): r.containment for r in containment.contained_items(docs, items).collect()}
    assert found == {(1, 1): 1.0, (2, 1): pytest.approx(31 / 36), (6, 2): 1.0}
    clean = containment.without_test_items(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 5, 7, 8}


def test_languages_are_learned_from_bytes(spark):
    syllables = {"xx": ["ung", "sch", "keit"], "yy": ["eau", "oux", "é"]}
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choice(syllables[l]) + pick.choice(syllables[l]) for _ in range(60 + i)), l)
            for i, l in enumerate(["xx", "yy"] * 60)]
    odd = [(900, None, None), (901, "", "xx"), (902, "12 !!", "yy"), (903, "ungkeit " * 20_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, docs.where("doc_id < 80")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[80:])
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xx"]
    assert all(0 <= r.score <= 1 for r in found.values())
    unlearned = language.identify_languages(docs, docs.where("lang is null")).select("lang_pred").distinct().collect()
    assert [r[0] for r in unlearned] == ["und"]


def test_quality_and_toxicity_reach_held_out_accuracy(spark):
    pick, rows = random.Random(4), []
    for i in range(600):
        words = prose(i, 80).split()
        bad, rude = i % 3 == 0, i % 4 == 0
        if bad:
            words = [w + "###" for w in words]
        if rude:
            words[pick.randrange(80)] = pick.choice(["Idiot", "moron", "schlumpf" + str(i)])
            words[pick.randrange(80)] = "you stupid"
        rows.append((i, " ".join(words), int(not bad), int(rude)))
    docs = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", 1, 0)], "doc_id long, text string, good int, rude int")
    learned = docs.where("doc_id < 400")
    good = {r.doc_id: r.score for r in quality.score_quality(docs, learned.withColumnRenamed("good", "label")).collect()}
    rude = {r.doc_id: r.score for r in toxicity.score_toxicity(
        docs, learned, learned.withColumnRenamed("rude", "label")).collect()}
    assert len(good) == len(rude) == 602 and all(0 <= s <= 1 for s in [*good.values(), *rude.values()])
    assert sum((good[i] >= 0.5) == bool(g) for i, _, g, _ in rows[400:]) >= 190
    assert sum((rude[i] >= 0.7) == bool(t) for i, _, _, t in rows[400:]) >= 190


def test_likelihood_bases_are_exact_and_the_model_is_better(spark):
    from math import log10

    topics = [[f"{t}{i}" for i in range(50)] for t in "ab"]
    pick = random.Random(6)
    texts = [(i, " ".join(pick.choice(topics[i % 2]) for _ in range(90))) for i in range(120)]
    texts += [(500, None), (501, ""), (502, "Never SEEN before " * 3), (503, "a1 " * 30_000)]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in markov.score_texts(docs, docs.where("doc_id < 100")).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts}
    counts = Counter(w for i, t in tokens.items() if i < 100 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
    assert sum(found[i].score > found[i].base_score for i in range(100, 120)) >= 18


def test_the_model_learns_from_whole_training_texts(spark):
    import numpy as np
    from tallyho.llm.words import word_chunks

    texts = [(i, prose(i, 60) + " " + prose(90 + i, 1500, 30 + i)) for i in range(8)]
    [(_, _, words)] = word_chunks(pa.array([t for _, t in texts]), lower=True)
    hashes, shared = markov._hashes_and_classes(words)
    known, counts = np.unique(np.append(hashes, [markov.END] * len(texts)), return_counts=True)
    vocabulary = markov.Vocabulary(known, counts, np.arange(len(known)), np.ones(markov.SHARED_CLASSES), len(known))
    end = int(np.searchsorted(known, markov.END))
    want = markov._first_chain(vocabulary)
    segments = markov._segments(vocabulary.look_up(hashes, shared)[1], words.first, end)
    for _ in range(markov.ROUNDS):
        want = markov.Chain.from_counts(*want.expected_counts(segments))
    got = markov._train(frame(spark, texts), vocabulary, end)
    for part in ("start", "move", "emit"):
        assert np.allclose(getattr(got, part), getattr(want, part), atol=1e-6)


def test_training_reads_its_texts_once(spark):
    import numpy as np

    texts = [(1, None), (2, ""), (3, " \n "), *((i, prose(i, 100)) for i in range(4, 20))]
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    known = np.array([markov.END])
    vocabulary = markov.Vocabulary(known, np.array([len(texts)]), np.array([0]), np.ones(markov.SHARED_CLASSES), 1)
    chain = markov._train(frame(spark, texts).select("text").mapInArrow(watched, "text string"), vocabulary, 0)
    assert read.value == len(texts)
    assert np.allclose(chain.emit.sum(axis=0), 1)


def test_forward_recursion_equals_the_sum_over_all_paths():
    import numpy as np

    chance = np.random.default_rng(1)
    chain = markov.Chain.from_counts(chance.random(3), chance.random((3, 3)), chance.random((4, 3)))
    texts = [[0, 2, 1], [], [1, 1]]
    first = np.cumsum([0] + [len(t) for t in texts])
    got = chain.log10_likelihood(np.array(sum(texts, [])), first, 3)
    for value, text in zip(got, texts):
        total = 0
        for path in itertools.product(range(3), repeat=len(text) + 2):
            p = chain.start[path[0]]
            for a, b, c in zip(path, path[1:], [*text, 3]):
                p *= chain.move[a, b] * chain.emit[c, b]
            total += p
        assert value == pytest.approx(np.log10(total))


def test_near_copies_shuffle_no_texts(spark, monkeypatch):
    plans, stored = [], near_copies._stored

    def noted(rows):
        if rows.columns == ["doc_id", "bag"]:
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return stored(rows)

    monkeypatch.setattr(near_copies, "_stored", noted)
    text, limit = prose(1, 80), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = near_copies.near_copy_classes(frame(spark, [(1, text), (2, text + " end"), (3, prose(2, 80))])).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (3, 3)]
    [plan] = plans
    assert "hashpartitioning(doc_id" not in plan[plan.index("MapInArrow"):]


def test_empty_tables(spark):
    none = frame(spark, [(1, "x")]).where("doc_id = 0")
    labels = none.select("doc_id", F.lit(1).alias("label"))
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (substrings.remove_repeated_passages(none), near_copies.near_copy_classes(none),
                   containment.contained_items(none, items), language.identify_languages(none, none),
                   quality.score_quality(none, labels), toxicity.score_toxicity(none, none, labels),
                   markov.score_texts(none, none)):
        assert result.collect() == []
