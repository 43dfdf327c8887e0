"""Toxicity scores by weak supervision.

Many voters, one per insult and one per pattern, look at a document.  A
generative label model estimates how often each voter speaks up in toxic and in
clean documents, and which voters merely repeat each other, and gives every
sampled document a posterior label.  A linear classifier over words and word
beginnings then learns from those labels and finds insults, also in other
languages and with any ending, that no voter knows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.words import WORDS_AND_SIGNS, Words, hash_ranges, word_chunks

# Insults and slurs on intelligence, worth, character and appearance, and hostile commands.
INSULTS = """
    airhead bastard bitch bonehead brainless brat buffoon clown coward creep cretin crook deadbeat degenerate
    despicable dimwit dirtbag disgrace disgusting dope dork dumb dumbass dummy dunce fool foolish freak garbage
    halfwit hideous hypocrite idiot idiotic ignorant imbecile incompetent jackass jerk joke lame liar loser lowlife
    lunatic maggot miserable moron moronic nasty nitwit nobody parasite pathetic pig psycho rat repulsive revolting
    ridiculous rubbish savage scum scumbag shameful sicko simpleton skank slime slob snake sucker stupid stupidity
    thug traitor trash troll twit ugly useless vermin weasel weirdo wimp worthless wretch
    arse arsehole asshole bullshit crap damn fuck fucker fucking shit shitty slut whore wanker
    hate kill shut
""".split()
#: Words that address the reader, which make an insult right after them personal.
ADDRESS = "you your youre yourself u ur".split()

SAMPLE_DOCS = 6000
GUESS_WEIGHT = 0.1
PREFIX_BYTES = (4, 5, 6, 7)
BUCKETS = 1 << 18
MAX_FEATURES = 512


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return hash_ranges(data, np.concatenate([[0], ends[:-1]]), ends)


_INSULTS, _ADDRESS = _hash_words(INSULTS), _hash_words(ADDRESS)
_SORTED = np.argsort(_INSULTS)
N_VOTERS = len(INSULTS) + 3


def _votes(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, voter): voters that speak up, each once per text.

    The last three voters see an insult after a word of address, two different
    insults in one text, and an insult before an exclamation mark.
    """
    place = np.minimum(np.searchsorted(_INSULTS[_SORTED], hashes), len(INSULTS) - 1)
    hit = np.flatnonzero(_INSULTS[_SORTED][place] == hashes)
    text, voter = words.text_of[hit], _SORTED[place[hit]]
    both = np.unique(text * N_VOTERS + voter)
    text_of, last = words.text_of, len(hashes) - 1
    patterns = []
    for k in (1, 2, 3):
        before = np.maximum(hit - k, 0)
        patterns.append(text[(text_of[before] == text) & np.isin(hashes[before], _ADDRESS)] * N_VOTERS + len(INSULTS))
    many, n = np.unique(both // N_VOTERS, return_counts=True)
    patterns.append(many[n > 1] * N_VOTERS + len(INSULTS) + 1)
    after = np.minimum(hit + 1, last)
    loud = (text_of[after] == text) & (words.data[words.start[after]] == ord("!")) if len(hit) else hit > 0
    patterns.append(text[loud] * N_VOTERS + len(INSULTS) + 2)
    both = np.unique(np.concatenate([both, *patterns]))
    return both // N_VOTERS, both % N_VOTERS


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The voters and the word buckets of each sampled text."""
    for batch in batches:
        for at, to, words in word_chunks(batch.column("text"), lower=True, kinds=WORDS_AND_SIGNS):
            hashes = words.hashes()
            text, voter = _votes(words, hashes)
            used = np.unique(np.concatenate([words.text_of * BUCKETS + b for b in _buckets(words, hashes)]))
            lists = [pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(to - at + 1)).astype(np.int32)), pa.array(item.astype(np.int32)))
                for owner, item in ((text, voter), (used // BUCKETS, used % BUCKETS))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[at:to], batch.column("label")[at:to], *lists],
                                             ["doc_id", "label", "voters", "buckets"])


def _list_items(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every item of a column of lists."""
    lists = lists.combine_chunks()
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each row of a 0/1 vote matrix.

    ``labels`` holds 1, 0, or -1 where unknown; known labels are kept.  Each
    round estimates the voters' rates in both classes from the posteriors, and
    the correlation of voters within a class; a voter's say is divided by the
    number of voters it stands in for.
    """
    known = labels >= 0
    chance = np.where(known, labels, np.where(votes.any(axis=1), 0.7, 0.05)).astype(float)
    for _ in range(rounds):
        share = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        rates, same = [], np.zeros((votes.shape[1],) * 2)
        for weight in (1 - chance, chance):
            rate = (weight @ votes + 0.05) / (weight.sum() + 1)
            centred = (votes - rate) * np.sqrt(weight)[:, None]
            cov = centred.T @ centred
            scale = np.sqrt(np.diag(cov) + 1e-9)
            same += np.abs(cov / np.outer(scale, scale)) * weight.mean()
            rates.append(rate)
        np.fill_diagonal(same, 0)
        say = 1 / (1 + np.where(same > 0.2, same, 0).sum(axis=1))
        spoken = say * np.log(rates[1] / rates[0])
        silent = say * np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(share / (1 - share)) + votes @ spoken + (1 - votes) @ silent
        new = np.where(known, labels, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance


def _buckets(words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Feature buckets of each word: its own and one for each length of its beginning."""
    yield (hashes >> np.uint64(46)).astype(np.int64)
    for size in PREFIX_BYTES:
        begin = hash_ranges(words.data, words.start, np.minimum(words.end, words.start + size))
        yield (begin >> np.uint64(46)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Log-odds of a document: ``bias`` plus the weights of the distinct buckets its words fall in."""

    weights: np.ndarray
    bias: float

    def probabilities(self, words: Words) -> np.ndarray:
        text_of, found = words.text_of, []
        for bucket in _buckets(words, words.hashes()):
            hit = np.flatnonzero(self.weights[bucket])
            found.append(text_of[hit] * BUCKETS + bucket[hit])
        both = np.unique(np.concatenate(found))
        odds = np.bincount(both // BUCKETS, self.weights[both % BUCKETS], minlength=len(words.counts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(rows: np.ndarray, items: np.ndarray, chance: np.ndarray, trust: np.ndarray,
          ridge: float = 0.005) -> ToxicityModel:
    """Logistic regression (Newton steps) on posterior labels over buckets that clearly go with toxicity.

    Text ``rows[i]`` has bucket ``items[i]``.  ``trust`` weighs the texts: a
    guessed label counts less than a known one.
    """
    used = np.bincount(items, trust[rows], minlength=BUCKETS)
    toxic = np.bincount(items, (trust * chance)[rows], minlength=BUCKETS)
    share = np.clip(trust @ chance / trust.sum(), 1e-3, 1 - 1e-3)
    surplus = (toxic - used * share) / np.sqrt(used * share * (1 - share) + 1)
    chosen = np.argsort(-surplus, kind="stable")[:MAX_FEATURES]
    chosen = chosen[surplus[chosen] > 4]
    columns = np.full(BUCKETS, -1)
    columns[chosen] = np.arange(len(chosen))
    keep = columns[items] >= 0
    seen = np.zeros((len(chance), len(chosen) + 1))
    seen[rows[keep], columns[items[keep]]] = 1
    seen[:, -1] = 1
    weights = np.append(np.zeros(len(chosen)), np.log(share / (1 - share)))
    penalty = np.append(np.full(len(chosen), ridge), 1e-6)
    for _ in range(25):
        now = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
        slope = seen.T @ (trust * (now - chance)) + penalty * weights
        curve = (seen * (trust * np.maximum(now * (1 - now), 1e-4))[:, None]).T @ seen + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    every = np.zeros(BUCKETS)
    every[chosen] = weights[:-1]
    return ToxicityModel(every, float(weights[-1]))


def _scores(model: ToxicityModel) -> Callable:
    def rows(batches):
        for batch in batches:
            for at, to, words in word_chunks(batch.column("text"), lower=True, kinds=WORDS_AND_SIGNS):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:to], pa.array(model.probabilities(words))], ["doc_id", "score"])
    return rows


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is toxic: (doc_id, score), one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``.  The model learns from a
    sample of ``training`` (same columns), about 6000 documents with a ``label`` (1
    toxic, 0 clean) in ``labels`` and about 6000 of all.  Null and
    empty texts get the score of a text without any telling word.  Without
    training rows every score is 0.
    """
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    labels = labels.where("label is not null")
    known = labels.where(chance * labels.count() < SAMPLE_DOCS).groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label"))
    picked = training.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left").where(
        F.col("label").isNotNull() | (chance * training.count() < SAMPLE_DOCS))
    seen = picked.select("doc_id", "label", "text").mapInArrow(
        _sample_rows, "doc_id long, label int, voters array<int>, buckets array<int>").toArrow().sort_by("doc_id")
    if not len(seen):
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    voter_of, voters = _list_items(seen["voters"])
    votes = np.zeros((len(seen), N_VOTERS))
    votes[voter_of, voters] = 1
    given = seen["label"].fill_null(-1).to_numpy()
    model = train(*_list_items(seen["buckets"]), label_model(votes, given), np.where(given < 0, GUESS_WEIGHT, 1.0))
    return docs.select("doc_id", "text").mapInArrow(_scores(model), "doc_id long, score double")
