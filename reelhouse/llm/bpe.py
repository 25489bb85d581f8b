"""Encode and decode texts with a byte-level BPE vocabulary.

Every distinct piece of text in a batch is encoded once. A segment tree over the ranks of a
piece's adjacent pairs has the leftmost lowest rank at its root; a merge changes at most three
leaves, whose paths to the root are then brought up to date. The trees of many pieces are the
rows of one matrix, so that each step merges one pair in every piece at once.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import pieces, runs

NONE = np.int64(1 << 31)  # the rank of a pair that doesn't merge
KNOWN_PIECES = 400_000
FEW_PIECES = 24  # so few pieces of a size are merged one by one
LETTER, NUMBER, SPACE, OTHER = range(4)


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """For every code point whether it is a letter, a number, white space or something else."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for i in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(i))[0]
        if category in "LN":
            table[i] = LETTER if category == "L" else NUMBER
    # Code points with the Unicode property White_Space.
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def split_points(code: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Starts of the pieces that byte-level BPE encodes one by one.

    A piece is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters, numbers or other
    characters with the space before it, or white space. ``stops`` are the starts of texts.
    """
    n = len(code)
    kind = kinds()[code]
    start = np.empty(n, bool)
    start[:1] = True
    start[1:] = kind[1:] != kind[:-1]
    first = np.zeros(n + 1, bool)
    first[stops] = True
    start |= first[:n]
    ends = np.append(start[1:], True)
    # The last character of white space before a word: a space joins the word, another is a piece of its own.
    last = np.flatnonzero((kind == SPACE) & ends & ~first[1:])
    last = last[last < n - 1]
    start[last] = True
    joined = last[code[last] == 32]
    start[joined + 1] = False
    # An apostrophe that begins a piece of its own and has letters after it may begin a contraction.
    quote = np.flatnonzero((code[:-1] == 39) & start[:-1] & (kind[1:] == LETTER) & ~first[1:n])
    if len(quote):
        padded = np.append(code, [0, 0])
        one, two = padded[quote + 1], padded[quote + 2]
        two = np.where(first[np.minimum(quote + 2, n)], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        for size, at in ((2, quote[short]), (3, quote[long & ~short])):
            start[at + 1] = False
            after = at + size
            start[after[after < n]] = True
    return np.flatnonzero(start)


class Vocabulary:
    """Merges, ids and bytes of a byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        # The file writes bytes as printable characters: those that print stand for themselves, the others follow from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right = (np.array([ids[m[i]] for m in merges], np.int64) for i in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids["".join(m)] for m in merges], np.int64)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added = added
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        size = max([*ids.values(), *added.values()]) + 1
        words = [b""] * size
        for token, i in ids.items():
            words[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            words[i] = token.encode()
        self.words = words
        self.pair_ranks: dict[int, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids = np.empty(0, np.int64)
        self.known_counts = np.empty(0, np.int64)

    def lookup(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of known pieces, then for each piece asked for where its ids start and how many it has.

        Pieces stay known from batch to batch, up to about ``KNOWN_PIECES``.
        """
        if len(self.known) > KNOWN_PIECES or len(self.known_ids) > 8 * KNOWN_PIECES:
            self._forget()
        at = np.array([self.known.get(w, -1) for w in distinct], np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            ids, counts = self.encode_pieces([distinct[i].encode("utf-8", "surrogatepass") for i in new])
            at[new] = np.arange(len(new)) + len(self.known_counts)
            self.known.update((distinct[i], j) for i, j in zip(new, at[new].tolist(), strict=True))
            self.known_ids = np.append(self.known_ids, ids)
            self.known_counts = np.append(self.known_counts, counts)
        return self.known_ids, (np.cumsum(self.known_counts) - self.known_counts)[at], self.known_counts[at]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; -1 stands for no neighbour."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def encode_pieces(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, one piece after the other, and how many each has."""
        sizes = np.array([len(w) for w in words], np.int64)
        levels = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        counts = np.zeros(len(words), np.int64)
        found = []
        for level in np.unique(levels):
            own = np.flatnonzero(levels == level)
            step = max(1, (1 << 18) >> level)
            for i in range(0, len(own), step):
                part = own[i : i + step]
                if len(part) < FEW_PIECES:
                    single = [self._merge_one(words[j]) for j in part]
                    counts[part] = [len(s) for s in single]
                    found.append((part, np.concatenate(single)))
                    continue
                ids = self._merge([words[j] for j in part], sizes[part], level)
                kept = ids >= 0
                counts[part] = kept.sum(axis=1)
                found.append((part, ids[kept]))
        out = np.empty(counts.sum(), np.int64)
        starts = np.cumsum(counts) - counts
        for part, ids in found:
            out[np.repeat(starts[part], counts[part]) + runs(counts[part])] = ids
        return out, counts

    def _merge_one(self, word: bytes) -> np.ndarray:
        """Ids of one piece. The same tree as in ``_merge``, in lists, as array calls on one row cost more than the work."""
        if not self.pair_ranks:
            self.pair_ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))
        ranks, merged, size, never = self.pair_ranks, self.merged, len(word), int(NONE)
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        level = max(size - 1, 1).bit_length()
        width = 1 << level
        none = never << level
        leaves = np.full(width, none, np.int64)
        known = np.array(symbols, np.int64)
        leaves[: size - 1] = self.rank(known[:-1], known[1:]) * width + np.arange(size - 1)
        rows = [leaves]
        while len(rows[-1]) > 1:
            rows.append(np.minimum(rows[-1][::2], rows[-1][1::2]))
        tree = [none, *np.concatenate(rows[::-1]).tolist()]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while tree[1] < none:
            at, rank = tree[1] & (width - 1), tree[1] >> level
            gone = after[at]
            then, prior = after[gone], before[at]
            symbols[at] = new = int(merged[rank])
            symbols[gone] = -1
            after[at] = then
            changed = [(gone, none), (at, none)]
            if then < size:
                before[then] = at
                changed[1] = (at, ranks.get(new << 32 | symbols[then], never) * width + at)
            if prior >= 0:
                changed.append((prior, ranks.get(symbols[prior] << 32 | new, never) * width + prior))
            for place, value in changed:
                node = width + place
                while tree[node] != value:
                    tree[node] = value
                    if node == 1:
                        break
                    other = tree[node ^ 1]
                    value = value if value < other else other
                    node >>= 1
        ids = np.array(symbols, np.int64)
        return ids[ids >= 0]

    def _merge(self, words: list[bytes], sizes: np.ndarray, level: int) -> np.ndarray:
        """Ids of pieces of up to 2**level bytes, a row each, with -1 where a symbol was merged away."""
        n, width = len(words), 1 << level
        symbols = np.full((n, width), -1, np.int64)
        inside = np.arange(width) < sizes[:, None]
        symbols[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        # Links to the neighbouring symbols, with one more column for those beyond either end.
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[np.arange(n), sizes - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        symbols = np.hstack([symbols, np.full((n, 1), -1, np.int64)])
        # A leaf holds its pair's rank and then its place, so that the smallest is the leftmost of the lowest rank.
        # The place gets as many bits as the width needs.
        none = NONE << level
        tree = np.full((n, 2 * width), none, np.int64)
        place = np.arange(width)
        tree[:, width:] = self.rank(symbols[:, :width], symbols[np.arange(n)[:, None], after[:, :width]]) * width + place
        for h in range(level - 1, -1, -1):
            a = 1 << h
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] < none]):
            root = tree[rows, 1]
            at, rank = root & (width - 1), root >> level
            gone = after[rows, at]
            then, prior = after[rows, gone], before[rows, at]
            symbols[rows, at] = self.merged[rank]
            symbols[rows, gone] = -1
            after[rows, at] = then
            before[rows, then] = at
            here = self.rank(symbols[rows, at], symbols[rows, then])
            left = self.rank(symbols[rows, prior], symbols[rows, at])
            tree[rows, width + gone] = none
            tree[rows, width + at] = here * width + at
            real = prior < width
            tree[rows[real], width + prior[real]] = left[real] * width + prior[real]
            prior = np.where(real, prior, at)
            for changed in (gone, at, prior):
                node = (width + changed) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node >> 1
        return symbols[:, :width]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and how many each has."""
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            at = 0
            for m in self.added_pattern.finditer(text) if self.added_pattern else ():
                parts += [text[at : m.start()], m[0]]
                owner += [i, i]
                special += [-1, self.added[m[0]]]
                at = m.end()
            parts.append(text[at:])
            owner.append(i)
            special.append(-1)
        plain = [p if s < 0 else "" for p, s in zip(parts, special, strict=True)]
        whole = "".join(plain)
        code = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(p) for p in plain], np.int64)
        stops = np.cumsum(sizes) - sizes
        starts = split_points(code, stops) if len(code) else np.empty(0, np.int64)
        bounds = [*starts.tolist(), len(code)]
        distinct: dict[str, int] = {}
        which = np.array([distinct.setdefault(whole[a:b], len(distinct)) for a, b in zip(bounds, bounds[1:], strict=False)], np.int64)
        ids, first, counts = self.lookup(list(distinct))
        out = ids[np.repeat(first[which], counts[which]) + runs(counts[which])] if len(which) else np.empty(0, np.int64)
        # Pieces of each part, then ids of each part.
        until = np.append(0, np.cumsum(counts[which]) if len(which) else [])
        edges = until[np.searchsorted(starts, np.append(stops, len(code)))].astype(np.int64)
        lengths = np.diff(edges)
        if any(s >= 0 for s in special):
            special = np.array(special)
            out = np.insert(out, edges[:-1][special >= 0], special[special >= 0])
            lengths = lengths + (special >= 0)
        return out, np.bincount(owner, lengths, len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, added tokens included; bytes that aren't UTF-8 become replacement characters."""
        words = self.words
        return b"".join([words[i] for i in ids.tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _share(docs: DataFrame, vocabulary_file: str) -> str:
    """Hand the vocabulary file to every executor; returns its name there."""
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    return vocabulary_file.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, vocabulary_file: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array. Null and empty texts have no ids."""
    name = _share(docs, vocabulary_file)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = vocabulary(SparkFiles.get(name))
        for texts in batches:
            yield pd.Series([x.astype(np.int32) for x in _encoded(bpe, texts)], dtype=object)

    return docs.withColumn(out_col, ids(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))


def decode_ids(tokens: DataFrame, vocabulary_file: str, ids_col: str = "token_ids", out_col: str = "text") -> DataFrame:
    """Add the text of each array of token ids. A null array gives an empty text."""
    name = _share(tokens, vocabulary_file)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = vocabulary(SparkFiles.get(name))
        for rows in batches:
            yield pd.Series([bpe.decode(np.asarray(x if x is not None else [], np.int64)) for x in rows], dtype=object)

    return tokens.withColumn(out_col, text(F.col(ids_col)))


def _encoded(bpe: Vocabulary, texts: pd.Series) -> Iterator[np.ndarray]:
    texts = texts.tolist()
    for a, b in pieces(texts, 1 << 18):
        ids, counts = bpe.encode(texts[a:b])
        yield from np.split(ids, np.cumsum(counts)[:-1])


def round_trip(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and return digests of both.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8). Null texts count as empty.
    """
    name = _share(docs, vocabulary_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(SparkFiles.get(name))
        for texts in batches:
            yield pd.DataFrame([(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                                 hashlib.sha256(bpe.decode(ids).encode("utf-8")).hexdigest()) for ids in _encoded(bpe, texts)],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = digests(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return docs.select(F.col(id_col), found.alias("found")).select(id_col, "found.*")
