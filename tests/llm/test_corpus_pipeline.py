"""Each stage of the corpus pipeline, and the corpus queries' folds and digests, on small made-up documents."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from tallyho.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, places string, n_words int"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(n))


def documents(spark, texts, lang="en"):
    rows = [(i, t, lang, "web", len(t or ""), f"place {i}", -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def ids(frame):
    return sorted(r.doc_id for r in frame.collect())


def test_without_known_languages_every_text_with_letters_stays(spark):
    docs = documents(spark, {1: "some words", 2: "12 34", 3: None, 4: "", None: "no id"}, lang=None)
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == [1]


def test_one_of_each_group_of_near_copies_stays(spark):
    text = prose(1, 200)
    docs = documents(spark, {5: text, 3: text + " more", 9: prose(2, 200), 7: None, 8: text})
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert ids(kept.where("text is not null")) == [3, 9]
    assert kept.columns == docs.columns


def test_repeated_passages_go_and_all_columns_stay(spark):
    shared = prose(3, 60)
    docs = documents(spark, {1: prose(4, 30) + " " + shared, 2: shared + " " + prose(5, 30), 3: shared, 4: None})
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert sorted(kept) == [1, 2, 4]
    assert kept[2].text == prose(5, 30) and kept[2].n_chars == len(kept[2].text)
    assert (kept[2].places, kept[2].n_words, kept[1].text) == ("place 2", -1, prose(4, 30) + " " + shared)


def test_documents_with_a_test_item_go(spark, scratch):
    item = prose(6, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, {1: prose(7, 300) + " " + item + " " + prose(8, 300), 2: prose(9, 300), 3: None})
    assert ids(corpus_pipeline.drop_test_items(spark, docs, scratch)) == [2, 3]


def test_the_mix_keeps_every_document(spark):
    docs = documents(spark, {i: prose(i, 5) for i in range(50)})
    assert ids(corpus_pipeline.order_by_source_share(spark, docs, "")) == list(range(50))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    insult = "you stupid idiot"  # made up for the test
    texts = {i: f"{prose(i, 30)}\t{insult if i % 3 == 0 else 'kind words'} \n" for i in range(1, 400)}
    texts |= {400: None, 401: " ", 402: prose(1, 30) + "  " + prose(402, 3)}
    documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 == 0)) for i in range(1, 400)],
                          "doc_id long, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    return root, texts


@pytest.mark.parametrize("query, folds, held, least", [
    (queries.document_toxicity, 3, 1, 0.7), (queries.document_quality, 5, 0, 0.3)])
def test_scores_name_their_fold_and_class(spark, tables, query, folds, held, least):
    rows = query(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in rows) == sorted(tables[1])
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)


def test_digest_of_what_repeated_passages_leave(spark, tables):
    root, texts = tables
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    for r in queries.repeated_passage_removal(spark, root).collect():
        mine = words[r.doc_id]
        gone = {at + k for at in range(len(mine) - 12) if first[tuple(mine[at:at + 13])] < r.doc_id for k in range(13)}
        left = " ".join(w for at, w in enumerate(mine) if at not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(mine), len(gone), hashlib.sha256(left.encode()).hexdigest())
