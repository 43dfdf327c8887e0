"""Token counts that follow edits without encoding whole texts again.

A text is cut into pieces at places where the tokenizer always starts a new
pre-token: before a single space between a visible character and a letter.
Tokens never cross such a place, so a text has as many tokens as its pieces
together.  The pieces are the leaves of a segment tree of lengths and token
counts.  An edit encodes the pieces it touches again, joined to a neighbour
where the cut between them no longer is a safe one, and updates the sums above.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

PIECE_CHARS = 512
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A cut is made after the first group, a visible character, in front of a space and a letter.
SAFE_CUT = re.compile(r"(\S) (?=[^\W\d_])")

# Mail addresses, and numbers of eight or more digits such as phone, card and account numbers.
PERSONAL_DATA = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+|(?<!\d)\+?\d(?:[ ().-]?\d){7,18}(?!\d)")
MASK = "[masked]"
EDITS = "array<struct<start: int, stop: int, text: string>>"


def load_encoding(rank_data: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoding from the content of a rank file."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_data.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut_pieces(text: str) -> list[str]:
    """The text in pieces of about ``PIECE_CHARS`` characters, cut at safe places only."""
    pieces, at = [], 0
    while len(text) - at > PIECE_CHARS:
        cut = SAFE_CUT.search(text, at + PIECE_CHARS - 1)
        if cut is None:
            break
        pieces.append(text[at:cut.end(1)])
        at = cut.end(1)
    return [*pieces, text[at:]]


class TokenTree:
    """Segment tree over the pieces of one text, with the number of characters and tokens below each node."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.pieces = count, cut_pieces(text)
        self.width = 1 << (len(self.pieces) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        self.encoded = 0
        for leaf, piece in enumerate(self.pieces, self.width):
            self.chars[leaf], self.tokens[leaf] = len(piece), count(piece)
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _find(self, place: int) -> tuple[int, int]:
        """The piece that holds a character place, and the place in it."""
        node = 1
        while node < self.width:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.width, place

    def _set(self, piece: int, text: str) -> None:
        self.pieces[piece] = text
        node = piece + self.width
        self.chars[node], self.tokens[node] = len(text), self.count(text) if text else 0
        self.encoded += len(text)
        while node > 1:
            node //= 2
            self._add_up(node)

    def _neighbour(self, piece: int, step: int) -> int | None:
        piece += step
        while 0 <= piece < len(self.pieces):
            if self.pieces[piece]:
                return piece
            piece += step
        return None

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in the place of characters ``start`` to ``stop`` and correct the counts."""
        first, at = self._find(start)
        last, to = self._find(max(start, stop - 1))
        to += stop > start
        joined = self.pieces[first][:at] + text + self.pieces[last][to:]
        gone = list(range(first + 1, last + 1))
        while (before := self._neighbour(first, -1)) is not None and not SAFE_CUT.match(
                self.pieces[before][-1] + joined[:2]):
            joined = self.pieces[before] + joined
            gone.append(first)
            first = before
        while (after := self._neighbour(max([first, *gone]), 1)) is not None and not (
                joined and SAFE_CUT.match(joined[-1] + self.pieces[after][:2])):
            joined += self.pieces[after]
            gone.append(after)
        for piece in gone:
            self._set(piece, "")
        self._set(first, joined)


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("text", pa.string())]))
    for batch in batches:
        edits = [[(m.start(), m.end(), MASK) for m in PERSONAL_DATA.finditer(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, kind)], ["doc_id", "text", "edits"])


def mask_edits(docs: DataFrame) -> DataFrame:
    """(doc_id, text, edits): the edits that would mask mail addresses and long numbers in each text."""
    return docs.select("doc_id", "text").mapInArrow(_masked, f"doc_id long, text string, edits {EDITS}")


def _counts(rank_data: bytes) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_data)

        def count(text: str) -> int:
            return len(encoding.encode_ordinary(text))

        for batch in batches:
            out = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                text = text.as_py() or ""
                tree = TokenTree(text, count)
                before = tree.n_tokens
                for edit in sorted(edits.as_py() or [], key=lambda e: (e["start"], e["stop"]), reverse=True):
                    tree.replace(edit["start"], edit["stop"], edit["text"] or "")
                out.append((before, tree.n_tokens, len(text), tree.encoded))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_tokens", "n_tokens_after", "n_chars", "n_chars_encoded_again"])
    return rows


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokens of every text before and after its edits.

    ``docs`` needs ``doc_id`` (long), ``text`` and ``edits``, a list of (start,
    stop, text): character ranges of the original text, which must not overlap,
    and what takes their place.  ``rank_file`` is the path of a byte-level BPE
    rank file on the driver's machine; tasks get its content.  Returns ``doc_id, n_tokens, n_tokens_after,
    n_chars, n_chars_encoded_again``, one row per input row; the last tells how
    little of a text its edits made the tokenizer read again.  A null or empty
    text has no tokens, null edits are none.
    """
    return docs.select("doc_id", "text", "edits").mapInArrow(
        _counts(Path(rank_file).read_bytes()),
        "doc_id long, n_tokens long, n_tokens_after long, n_chars long, n_chars_encoded_again long")
