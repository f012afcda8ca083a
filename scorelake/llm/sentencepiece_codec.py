"""SentencePiece (merge-type) encoding with seeded merge-dropout, and decoding without loss.

Encoding starts from single characters. An agenda holds every pair of neighbours that forms a piece of the vocabulary,
best score first; each is merged in turn, which may put new pairs on the agenda. With dropout, a keyed hash decides for
each candidate whether it is passed over. The key is made of the seed, the document's id and the word's place in the text,
so every occurrence of a word is cut on its own, and the same seed always cuts a document the same way. A character that no
piece covers becomes its UTF-8 bytes. Joining the pieces gives back the exact text.

No piece reaches over the start of a word, so texts are cut before spaces. A word's plain cut and the merges that lead to it
are worked out once. An occurrence that passes over none of these merges has the plain cut; only the others are merged anew.
Words are merged side by side: each step takes the best candidate off every word's agenda at once.
"""

from __future__ import annotations

import heapq
import os
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.stages import append_from_text

_MASK = (1 << 64) - 1
_NEVER = np.int64(1 << 62)
_PLACES = 1 << 20
#: Longest word that is merged side by side with others.
_SHORT = 64


def _mixed(h: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


class Lists(NamedTuple):
    """Many lists of numbers: their sizes, and the values one after another."""

    sizes: np.ndarray
    values: np.ndarray

    @staticmethod
    def none(kind: type) -> Lists:
        return Lists(np.empty(0, np.int64), np.empty(0, kind))

    def and_(self, other: Lists) -> Lists:
        return Lists(np.concatenate([self.sizes, other.sizes]), np.concatenate([self.values, other.values]))

    def take(self, which: np.ndarray) -> Lists:
        """The lists with these numbers, in this order."""
        sizes = self.sizes[which]
        shift = (np.cumsum(self.sizes) - self.sizes)[which] - (np.cumsum(sizes) - sizes)
        return Lists(sizes, self.values[np.repeat(shift, sizes) + np.arange(sizes.sum())])


class Codec:
    """Encoder and decoder of one vocabulary.

    ``dropout`` is the share of candidate merges passed over. A word's ``key`` decides which; without a key none are.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0, most: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        plain = [i for i in range(n) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.scores = {p: -sp.get_score(i) for p, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b""] * n
        for p, i in self.ids.items():
            self.text[i] = p.encode()
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        joined = "".join(p for p in self.ids if len(p) > 1)
        across = any(re.search(r"[^ ] ", p) for p in self.ids)
        self.units = re.compile(r"(?s).+" if across else r"\n|[^ \n]+| +[^ \n]*" if "\n" not in joined else r"[^ ]+| +[^ ]*")
        self.skip_below, self.seed, self.most = int(dropout * (1 << 64)), seed, most
        self.known: dict[str, int] = {}  # numbers of words whose plain cut and the merges that lead to it are at hand
        self.cuts, self.merges = Lists.none(np.int32), Lists.none(np.int64)
        self.char_ids = np.arange(n, n + 0x110000, dtype=np.int64)  # a character without a piece keeps its own number
        for p, i in self.ids.items():
            if len(p) == 1:
                self.char_ids[ord(p)] = i
        number = lambda part: self.ids.get(part, self.char_ids[ord(part)] if len(part) == 1 else None)
        pairs = [(a << 21 | b, i) for p, i in self.ids.items() for k in range(1, len(p)) if (a := number(p[:k])) is not None and (b := number(p[k:])) is not None]
        pairs, merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        # Pairs lie in a table by hash; those whose place is taken follow in order of size.
        self.pairs, self.merged = np.full(_PLACES, -1, np.int64), np.zeros(_PLACES, np.int64)
        places, first = np.unique(self._place(pairs), return_index=True)
        self.pairs[places], self.merged[places] = pairs[first], merged[first]
        self.more, self.more_merged = np.delete(pairs, first), np.delete(merged, first)
        self.crowded = np.zeros(_PLACES, bool)
        self.crowded[self._place(self.more)] = True
        self.rank = np.zeros(n, np.int64)
        listed = sorted(set(self.scores.values()))
        for p, i in self.ids.items():
            self.rank[i] = bisect_left(listed, self.scores[p])

    def merge(self, unit: str, key: int | None = None) -> list[int]:
        """Pieces of one unit, by working through the agenda of candidate merges."""
        if (self.skip_below == 0 or key is None) and unit in self.ids:
            return [self.ids[unit]]
        scores, parts, n = self.scores, list(unit), len(unit)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(scores[p], i, p) for i in range(n - 1) if (p := unit[i:i + 2]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != len(piece):
                continue  # one of the two has since been merged elsewhere
            if self.skip_below and key is not None:
                h = (key + (i << 32) + self.ids[piece]) * 0x9E3779B97F4A7C15 & _MASK
                if (h ^ h >> 29) * 0xBF58476D1CE4E5B9 & _MASK < self.skip_below:
                    continue
            parts[i], parts[j] = piece, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := piece + parts[k]) in scores:
                    heapq.heappush(agenda, (scores[p], i, p))
            if (h := before[i]) >= 0 and (p := parts[h] + piece) in scores:
                heapq.heappush(agenda, (scores[p], h, p))
        out = []
        for p in parts:
            if p in self.ids:
                out.append(self.ids[p])
            elif p:
                out.extend(self.bytes[b] for b in p.encode())
        return out

    @staticmethod
    def _place(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 20)).view(np.int64)

    def _skipped(self, key, merge):
        """Whether words with these keys pass over a merge, given as the place in the word (upper half) and the piece."""
        h = (key + merge.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) < np.uint64(self.skip_below)

    def _candidates(self, left, right, start, key):
        """Agenda entries of neighbouring parts: priority with the place in the word, and the merged piece."""
        pair = left << 21 | right
        at = self._place(pair)
        piece = self.merged[at]
        ok = self.pairs[at] == pair
        other = np.flatnonzero(self.crowded[at] & ~ok)
        if len(other):
            found = np.minimum(np.searchsorted(self.more, pair[other]), len(self.more) - 1)
            ok[other] = self.more[found] == pair[other]
            piece[other] = self.more_merged[found]
        if key is not None:
            ok &= ~self._skipped(key, start << 32 | piece)
        return np.where(ok, self.rank[piece] << 32 | start, _NEVER), piece

    def merge_all(self, units: list[str], keys: np.ndarray | None = None) -> tuple[Lists, Lists]:
        """Pieces of many short units, the same as ``merge`` gives for each; and the merges made, as ``_skipped`` takes them."""
        size = np.array([len(u) for u in units])
        part = self.char_ids[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        number = np.arange(len(units))
        start = np.arange(len(part)) - np.repeat(np.cumsum(size) - size, size)
        keys = keys if self.skip_below else None
        entry, piece = self._candidates(part, np.append(part[1:], 0), start, None if keys is None else np.repeat(keys, size))
        entry[np.cumsum(size) - 1] = _NEVER
        done, made = [], [(number[:0], part[:0])]
        while len(number):
            best = np.minimum.reduceat(entry, np.cumsum(size) - size)
            live = best < _NEVER
            if not live.all():
                rows = np.repeat(live, size)
                done.append((np.repeat(number[~live], size[~live]), part[~rows]))
                part, start, entry, piece = part[rows], start[rows], entry[rows], piece[rows]
                number, size, best = number[live], size[live], best[live]
                keys = None if keys is None else keys[live]
                if not len(number):
                    break
            at = np.flatnonzero(entry == np.repeat(best, size))
            part[at] = piece[at]
            made.append((number, start[at] << 32 | part[at]))
            rows = np.ones(len(part), bool)
            rows[at + 1] = False
            part, start, entry, piece = part[rows], start[rows], entry[rows], piece[rows]
            at, size = at - np.arange(len(at)), size - 1
            ends = np.cumsum(size)
            for left, inside in ((at, at < ends - 1), (at - 1, at > ends - size)):
                i = left[inside]
                entry[i], piece[i] = self._candidates(part[i], part[i + 1], start[i], None if keys is None else keys[inside])
            entry[ends - 1] = _NEVER
        number, part = _by_number(done)
        bare = part >= len(self.text)
        if bare.any():
            spelled = [[self.bytes[b] for b in chr(c - len(self.text)).encode()] for c in part[bare]]
            times = np.ones(len(part), np.int64)
            times[bare] = [len(x) for x in spelled]
            filled = np.repeat(bare, times)
            number, part = np.repeat(number, times), np.repeat(part, times)
            part[filled] = [b for x in spelled for b in x]
        count = lambda number: np.bincount(number, minlength=len(units))
        merged, merges = _by_number(made)
        return Lists(count(number), part.astype(np.int32)), Lists(count(merged), merges)

    def keys(self, ids: list[int], counts: np.ndarray) -> np.ndarray:
        """A key for each word of documents with these numbers and counts of words."""
        document = _mixed(np.array(ids, np.int64).view(np.uint64) + _mixed(np.array([self.seed], np.int64).view(np.uint64)))
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return _mixed(np.repeat(document, counts) + place.astype(np.uint64))

    def encode_all(self, texts: list[str], ids: list[int] | None = None) -> list[np.ndarray]:
        """Piece ids of whole texts; ``ids`` are the numbers by which the draws of different documents differ."""
        cut = [self.units.findall(" " + t) if t else [] for t in texts]
        words, counts = list(chain.from_iterable(cut)), np.array([len(units) for units in cut], np.int64)
        seen = set(words)
        apart = {u for u in seen if len(u) > _SHORT}
        long = [i for i, u in enumerate(words) if u in apart] if apart else []
        seen -= apart
        if len(self.known) + len(seen) > self.most:
            self.known, self.cuts, self.merges = {}, Lists.none(np.int32), Lists.none(np.int64)
        new = [u for u in seen if u not in self.known]
        if new:
            cuts, merges = self.merge_all(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.cuts, self.merges = self.cuts.and_(cuts), self.merges.and_(merges)
        which = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        keys = self.keys(ids or [0] * len(texts), counts)
        cuts = self.cuts
        if self.skip_below:
            short = np.flatnonzero(which >= 0)
            tried = self.merges.take(which[short])
            owner = np.repeat(short, tried.sizes)
            again = np.zeros(len(words), bool)
            again[owner[self._skipped(keys[owner], tried.values)]] = True
            again = np.flatnonzero(again)
            if len(again):
                which[again] = len(cuts.sizes) + np.arange(len(again))
                cuts = cuts.and_(self.merge_all([words[i] for i in again.tolist()], keys[again])[0])
        if long:
            which[long] = len(cuts.sizes) + np.arange(len(long))
            merged = [self.merge(words[i], int(keys[i])) for i in long]
            cuts = cuts.and_(Lists(np.array([len(x) for x in merged]), np.array(list(chain.from_iterable(merged)), np.int32)))
        pieces = cuts.take(which)
        ends = np.concatenate([[0], np.cumsum(pieces.sizes)])[np.cumsum(counts)]
        return np.split(pieces.values, ends[:-1]) if texts else []

    def decode(self, ids: np.ndarray) -> str:
        """The text whose encoding ``ids`` is."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _by_number(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of units and their values, joined and put in order of the numbers."""
    number, value = np.concatenate([n for n, _ in parts]), np.concatenate([v for _, v in parts])
    order = np.argsort(number, kind="stable")
    return number[order], value[order]


@lru_cache(maxsize=2)
def _codec(name: str, dropout: float, seed: int) -> Codec:
    with open(SparkFiles.get(name), "rb") as f:
        return Codec(f.read(), dropout, seed)


def _shipped(spark, model_file: str) -> str:
    """Give every executor the vocabulary file; its name there."""
    spark.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode_texts(docs: DataFrame, model_file: str, keep: list[str], id_col: str = "doc_id", text: str = "text",
                 dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """The columns ``keep`` with ``pieces`` (ids), ``n_pieces`` and ``lossless`` (decoding gave back the text).

    Each occurrence of a word is cut on its own, by the document's id and its place. A null or empty text has no pieces and
    is lossless. Repeated rows stay; columns of ``keep`` with the new names are replaced.
    """
    name = _shipped(docs.sparkSession, model_file)
    source = F.struct(F.coalesce(F.col(text), F.lit("")).alias("t"), F.xxhash64(id_col).alias("id"))

    def compute(rows: list[dict]) -> list:
        codec = _codec(name, dropout, seed)
        ids = codec.encode_all([r["t"] for r in rows], [r["id"] for r in rows])
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))
        return [pieces, np.diff(ends), [codec.decode(i) == r["t"] for i, r in zip(ids, rows)]]

    return append_from_text(docs, source, keep, "pieces array<int>, n_pieces int, lossless boolean", compute, rows=1024)


def decode_texts(encoded: DataFrame, model_file: str, keep: list[str], pieces: str = "pieces") -> DataFrame:
    """The columns ``keep`` with ``text``, joined from the piece ids; null ids give an empty text."""
    name = _shipped(encoded.sparkSession, model_file)
    ids = F.coalesce(F.col(pieces), F.array().cast("array<int>"))
    return append_from_text(encoded, ids, keep, "text string", lambda rows: [[_codec(name, 0.0, 0).decode(np.array(r, np.int32)) for r in rows]])
