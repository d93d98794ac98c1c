"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Texts are cut into words, and words of equal length advance together, one character at a
time.  Substring hashes are looked up among the sorted hashes of all pieces, and for every
position the longest last piece that holds is kept as a backpointer.  The model is a byte-pair
model: its ids are not the segmentation with the highest sum of scores but the one that merging
pairs by score leads to.  So a piece holds if merging would keep it apart from the piece before
it; exactly one segmentation passes, and it is the model's own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")  # no piece has a space after another character
_BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN, NONE = -1, -2
#: Bounds of what a worker remembers: encoded words, and pairs of pieces (a table with one place per hash).
WORDS_KEPT = 1_000_000
PAIR_BITS = 22
SEEN_BITS = 20
#: Longer words are cut where no piece spans two neighbouring characters; text without spaces is one long word.
LONG_WORD = 24
#: Characters of text whose new words are encoded together.
BATCH_CHARS = 10_000_000


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row of character codes."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + codes[:, i] + np.uint64(1)
    return out


@dataclass
class PieceModel:
    """A byte-pair model's pieces and scores, with what a worker has learnt about them."""

    pieces: list[str]
    scores: np.ndarray
    bytes_at: int
    plain: np.ndarray
    _words: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file; its pieces and scores then travel to the workers, not the path."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in ids])
        return cls([model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids]), model.piece_to_id("<0x00>"), plain)

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("pieces", "scores", "bytes_at", "plain")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, _words={})

    def _prepare(self) -> None:
        """Sorted piece hashes, lengths, and which pieces merging can reach at all."""
        self.size = np.array([len(p) if real else 0 for p, real in zip(self.pieces, self.plain)])
        self.longest = int(self.size.max())
        self.power = np.array([pow(int(_BASE), i, 1 << 64) for i in range(self.longest + 1)], np.uint64)
        self.hash = np.zeros(len(self.pieces), np.uint64)
        self.chars = np.zeros((len(self.pieces), self.longest + 2), np.uint64)  # the last columns stay 0
        for size in range(1, self.longest + 1):
            own = np.flatnonzero(self.size == size)
            if len(own):
                codes = np.array([[ord(c) for c in self.pieces[i]] for i in own], np.uint64)
                self.hash[own], self.chars[own, :size] = _hashes(codes)[:, -1], codes + np.uint64(1)
        own = np.flatnonzero(self.size)
        self.order = own[np.argsort(self.hash[own])]
        self.sorted = self.hash[self.order]
        self.seen = np.zeros(1 << SEEN_BITS, bool)  # leading bits of piece hashes, to skip most searches
        self.seen[self.sorted >> np.uint64(64 - SEEN_BITS)] = True
        self.pair_key = np.full(1 << PAIR_BITS, -1, np.int64)
        self.pair_apart = np.zeros(1 << PAIR_BITS, bool)
        self.reachable = np.zeros(len(self.pieces), bool)
        self.reachable[own] = self._merged(own, None)
        self.neighbours = {p[i : i + 2] for p, real in zip(self.pieces, self.plain) if real for i in range(len(p) - 1)}

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or ``NONE``."""
        found = np.full(hashes.shape, NONE)
        likely = self.seen[hashes >> np.uint64(64 - SEEN_BITS)]
        hashes = hashes[likely]
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        found[likely] = np.where(self.sorted[at] == hashes, self.order[at], NONE)
        return found

    def _merged(self, left: np.ndarray, right: np.ndarray | None) -> np.ndarray:
        """Merge the characters of ``left`` (and ``right`` after it) by score, leftmost first among equals.

        Tells whether one piece is left of ``left`` alone, or whether no merge crosses between the two.
        """
        length = self.size[left] + (0 if right is None else self.size[right])
        width = int(length.max())
        column = np.arange(width)[None, :]
        value = self.chars[left[:, None], np.minimum(column, self.longest)]
        if right is not None:
            value = value + self.chars[right[:, None], np.clip(column - self.size[left][:, None], -1, self.longest)]
        size = (column < length[:, None]).astype(np.int64)
        edge = np.full(len(left), width + 1) if right is None else self.size[left]
        apart, active = np.ones(len(left), bool), np.arange(len(left))
        while len(active):
            v, s = value[active], size[active]
            joined = v[:, :-1] * self.power[np.minimum(s[:, 1:], self.longest)] + v[:, 1:]
            piece = np.where((s[:, 1:] > 0) & (s[:, :-1] + s[:, 1:] <= self.longest), self._find(joined), NONE)
            score = np.where(piece >= 0, self.scores[piece], -np.inf)
            best = score.argmax(axis=1) if score.shape[1] else np.zeros(len(active), np.int64)
            row = np.arange(len(active))
            open_ = np.isfinite(score[row, best]) if score.shape[1] else np.zeros(len(active), bool)
            end = np.cumsum(s, axis=1)[row, best]
            crossed = open_ & (end == edge[active])
            apart[active[crossed]] = False
            go = open_ & ~crossed
            active, best, v, s, joined = active[go], best[go], v[go], s[go], joined[go]
            if not len(active):
                break
            row = np.arange(len(active))
            v[row, best] = joined[row, best]
            s[row, best] += s[row, best + 1]
            source = np.arange(width)[None, :] + (np.arange(width)[None, :] > best[:, None])
            past = source == width
            source = np.minimum(source, width - 1)
            value[active] = np.where(past, 0, np.take_along_axis(v, source, 1))
            size[active] = np.where(past, 0, np.take_along_axis(s, source, 1))
        return size[:, 0] == length if right is None else apart

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps each pair of pieces apart; pairs worked out before are remembered."""
        key = left * len(self.pieces) + right
        place = ((key.astype(np.uint64) * _BASE) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        out = self.pair_apart[place]
        new = self.pair_key[place] != key
        if new.any():
            pairs, back = np.unique(key[new], return_inverse=True)
            found = self._merged(pairs // len(self.pieces), pairs % len(self.pieces))
            out[new] = found[back]
            self.pair_key[place[new]] = key[new]
            self.pair_apart[place[new]] = out[new]
        return out

    def _viterbi(self, words: list[str]) -> None:
        """Encode words of one length and remember their ids."""
        length, count = len(words[0]), len(words)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(count, length)
        prefix = _hashes(codes.astype(np.uint64))
        last, back = np.full((length + 1, count), UNKNOWN), np.zeros((length + 1, count), np.int16)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(end, self.longest) + 1)
            piece = self._find(prefix[:, end] - prefix[:, end - sizes].T * self.power[sizes][:, None])
            piece[0, piece[0] == NONE] = UNKNOWN
            possible = (piece == UNKNOWN) | (piece >= 0) & self.reachable[piece]
            left = possible.sum(axis=0)
            for size in sizes[::-1]:  # the longest piece mostly holds; one segmentation does, so a last choice needs no test
                word = np.flatnonzero(possible[size - 1] & (back[end] == 0))
                before, own = last[end - size, word], piece[size - 1, word]
                left[word] -= 1
                holds = (left[word] == 0) | (before == UNKNOWN)
                holds[~holds] = self._apart(before[~holds], own[~holds])
                last[end, word[holds]], back[end, word[holds]] = own[holds], size
        found, at, free = np.zeros((count, length), np.int32), np.full(count, length), np.full(count, length)
        while (word := np.flatnonzero(at)).size:  # follow the backpointers; ids fill each row from its end
            free[word] -= 1
            found[word, free[word]] = last[at[word], word]
            at[word] -= back[at[word], word]
        raw, width = found.tobytes(), 4 * length
        for i, (word, first) in enumerate(zip(words, free.tolist())):
            self._words[word] = raw[i * width + 4 * first : (i + 1) * width]
        for i in np.flatnonzero((found == UNKNOWN).any(axis=1)):
            self._words[words[i]] = self._with_bytes(words[i], found[i, free[i] :])

    def _with_bytes(self, word: str, ids: np.ndarray) -> bytes:
        """The ids of ``word`` with unknown characters as their UTF-8 bytes."""
        out, at = [], 0
        for piece in ids.tolist():
            out.extend([piece] if piece != UNKNOWN else [self.bytes_at + b for b in word[at].encode("utf-8", "replace")])
            at += 1 if piece == UNKNOWN else int(self.size[piece])
        return np.array(out, np.int32).tobytes()

    def _parts(self, word: str) -> list[str]:
        """``word`` cut between characters that stand side by side in no piece, so that no merge crosses a cut."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, as the model's own library gives them; none for an empty text."""
        if not hasattr(self, "sorted"):
            self._prepare()
        if len(self._words) > WORDS_KEPT:
            self._words.clear()
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        unseen = {w for words in split for w in words if w not in self._words}
        long = {w: self._parts(w) for w in unseen if len(w) > LONG_WORD}
        new = defaultdict(list)
        for word in (unseen - long.keys()).union(*long.values()) - self._words.keys():
            new[len(word)].append(word)
        for words in new.values():
            self._viterbi(words)
        for word, parts in long.items():
            self._words[word] = b"".join([self._words[p] for p in parts])
        return [np.frombuffer(b"".join([self._words[w] for w in words]), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; byte pieces are joined to characters, control pieces are left out."""
        if not hasattr(self, "as_bytes"):
            self.as_bytes = [p.replace(SPACE, " ").encode() if real else b"" for p, real in zip(self.pieces, self.plain)]
            self.as_bytes[self.bytes_at : self.bytes_at + 256] = [bytes([b]) for b in range(256)]
        return b"".join([self.as_bytes[i] for i in ids]).decode("utf-8", "replace")[1:]


def _in_batches(texts: pa.Array) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        chars += len(part[-1])
        if chars > BATCH_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``(doc_id, pieces, n_pieces, exact)`` for every row of ``docs``.

    ``exact`` tells whether decoding gives the text back; only texts that hold the model's own
    space character (U+2581) do not come back, since it decodes as a space.  A null text counts as
    empty and has no pieces.  Repeated rows each keep theirs.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _in_batches(batch.column("text")):
                ids = model.encode(texts)
                counts = np.array([len(i) for i in ids], np.int32)
                ends = np.append(0, np.cumsum(counts)).astype(np.int32)
                exact = [model.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(counts), pa.array(exact)],
                    names=["doc_id", "pieces", "n_pieces", "exact"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, pieces array<int>, n_pieces int, exact boolean")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with a column ``text`` made from ``pieces``; null pieces give an empty text."""

    @F.pandas_udf("string")
    def text(pieces: pd.Series) -> pd.Series:
        return pd.Series([model.decode(p if p is not None else []) for p in pieces], dtype="object")

    return encoded.withColumn("text", text("pieces"))
