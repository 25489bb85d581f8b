"""Score documents by a stupid-backoff n-gram model of the whole corpus.

Texts are turned into blocks of word numbers. Each block asks for the counts of its distinct
n-grams. The requests meet in count tables partitioned by the n-gram's hash, and the totals go
back to the block, where they are summed per document. As a block asks once for each n-gram, a
very common one costs no more than a row per block. N-grams of three words or more are asked for only where both
shorter ones inside them occur elsewhere too, as the others can't.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import WHITE_SPACE, mix64, pack, pieces, unpack, utf8, words_of

ORDER = 3
BLOCK_BYTES = 1 << 22
SHARD_WORDS = 4_000_000  # words of the corpus for each count table
KEY_BITS = 56  # of an n-gram's hash
BACKOFF = 0.4
WORD = r"[^\x20\x09-\x0D]+"
BLOCK = "block string, ids array<string>, counts binary, words binary, sequence binary"


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: the hashes of a block's distinct words, and its texts as their numbers.

    A block is named by its place in the input, so one that has to be made again gets the same name.
    """
    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), count()
        for batch in batches:
            texts = utf8(batch["text"])
            for a, b in pieces(texts, BLOCK_BYTES):
                hashes, counts = map(np.concatenate, zip(*(words_of(texts[a + c : a + d], WHITE_SPACE) for c, d in pieces(texts[a:b])), strict=True))
                sequence, words = pd.factorize(hashes)
                # Frequent words get small numbers, which compress better.
                ranked = np.argsort(-np.bincount(sequence, minlength=len(words)), kind="stable")
                rank = np.empty_like(ranked)
                rank[ranked] = np.arange(len(ranked))
                sequence, words = rank[sequence], words[ranked]
                yield pd.DataFrame({"block": [f"{task}-{next(number)}"], "ids": [batch["id"].iloc[a:b].tolist()], "counts": [pack(counts, 4)],
                                    "words": [pack(words, 8)], "sequence": [planes(sequence, width(len(words)))]})

    return docs.mapInPandas(block, BLOCK)


def planes(values: np.ndarray, width: int) -> bytes:
    """The values' lowest bytes, then their next ones, and so on: small values then compress well."""
    return np.frombuffer(pack(values, width), np.uint8).reshape(-1, width).T.tobytes()


def from_planes(rows, width: int) -> np.ndarray:
    return np.concatenate([unpack(np.frombuffer(x, np.uint8).reshape(width, -1).T.tobytes(), width) for x in rows])


def width(n_words: int) -> int:
    """Bytes that a word's number takes in a block."""
    return 3 if n_words < 1 << 24 else 4


class Ngrams:
    """The distinct n-grams of a block, asked for in turns: words and pairs first, then one more word each turn.

    Each turn has its ``keys`` sorted by hash and their ``counts`` in the block. ``levels[k]`` has the places where n-grams of k + 1
    words end, and for each the place of its count among the keys of its turn. A turn needs to know how often the n-grams of those
    before it occur ``elsewhere``. ``totals`` has, by turn, how often they occur at all.
    """

    def __init__(self, block, elsewhere: list[np.ndarray], turn: int) -> None:
        words = unpack(block.words, 8)
        n = max(len(words), 1)
        sequence = from_planes([block.sequence], width(len(words))).astype(np.int64)
        self.sizes = unpack(block.counts, 4).astype(np.int64)
        place = np.arange(len(sequence)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)  # within the text
        self.levels = [(np.arange(len(sequence)), sequence)]
        ends = np.flatnonzero(place > 0)
        number, key = self._longer(sequence[ends - 1], sequence[ends], words, words, n, 1)
        self._ask([(sequence, words), (number, key)])
        self.levels = [(self.levels[0][0], self.at[0]), (ends, self.at[1])]
        self.totals = [self.counts + elsewhere[0]] if elsewhere else []
        for k in range(2, turn + 2):
            # N-grams that occur nowhere else can't be part of longer ones that do.
            often = self.totals[-1][self.levels[-1][1]] > 1
            ends, number = ends[often], number[often]
            last = np.full(len(sequence), -1, np.int64)
            last[ends] = number
            ends = ends[(place[ends] >= k) & (last[ends - 1] >= 0)]
            number, key = self._longer(last[ends - 1], sequence[ends], key, words, n, k)
            self._ask([(number, key)])
            self.levels.append((ends, self.at[0]))
            if len(elsewhere) >= k:
                self.totals.append(self.counts + elsewhere[k - 1])

    @staticmethod
    def _longer(before: np.ndarray, word: np.ndarray, keys: np.ndarray, words: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the n-grams that add a word to shorter ones, and the hash of each number."""
        number, found = pd.factorize(before * n + word)
        return number, mix64(keys[found // n] + np.uint64(k)) ^ words[found % n]

    def _ask(self, grams: list[tuple[np.ndarray, np.ndarray]]) -> None:
        keys = np.concatenate([key for _, key in grams]) >> np.uint64(64 - KEY_BITS)
        by_key = np.argsort(keys)
        position = np.empty_like(by_key)
        position[by_key] = np.arange(len(by_key))
        counts = np.concatenate([np.bincount(number, minlength=len(key)) for number, key in grams])
        starts = np.cumsum([0, *[len(key) for _, key in grams]])
        self.keys, self.counts = keys[by_key], counts[by_key]
        self.at = [position[number + start] for (number, _), start in zip(grams, starts, strict=False)]


def _known(answers: pd.DataFrame, turns: int) -> list[np.ndarray]:
    """What was answered in each turn, in the order of its keys."""
    by_turn = {turn: own.sort_values("shard") for turn, own in answers.groupby("turn")}
    return [from_planes(by_turn[t]["elsewhere"], 5).astype(float) if t in by_turn else np.empty(0) for t in range(turns)]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The count table of each hash. It grows with the hash, so sorted hashes lie together by table."""
    return ((keys >> np.uint64(KEY_BITS - 32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


ASKED = "turn int, shard int, block string, keys binary, counts binary"


def _request(block: str, asked: Ngrams, turn: int, shards: int) -> pd.DataFrame:
    """A block's n-grams by count table: the distances between their sorted hashes, which are smaller, and counts."""
    shard = shard_of(asked.keys, shards)
    bounds = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else []
    return pd.DataFrame(
        [(turn, int(shard[a]), block, planes(np.diff(asked.keys[a:b], prepend=np.uint64(0)), KEY_BITS // 8), planes(asked.counts[a:b], 4))
         for a, b in zip(bounds, bounds[1:], strict=False)], columns=["turn", "shard", "block", "keys", "counts"])


def _totals(requests: DataFrame) -> DataFrame:
    """Tell every block, in the order of its request, how often each n-gram occurs in the others."""
    def total(shard: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(from_planes([x], KEY_BITS // 8), dtype=np.uint64) for x in shard["keys"]]
        at, _ = pd.factorize(np.concatenate(keys))
        counts = from_planes(shard["counts"], 4)
        elsewhere = np.bincount(at, counts)[at].astype(np.uint64) - counts  # mostly 0, which compresses well
        ends = np.cumsum([len(x) for x in keys])
        return shard[["turn", "block", "shard"]].assign(elsewhere=[planes(x, 5) for x in np.split(elsewhere, ends[:-1])])

    return requests.groupBy("shard").applyInPandas(total, "turn int, block string, shard int, elsewhere binary")


def _answers(blocks: DataFrame, shards: int, order: int) -> DataFrame:
    """The totals of all n-grams up to an order that occur more than once, turn by turn."""
    def first(block: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        return _request(row.block, Ngrams(row, [], 0), 0, shards)

    def further(turn: int):
        def ask(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            row = next(block.itertuples())
            return _request(row.block, Ngrams(row, _known(answers, turn), turn), turn, shards)
        return ask

    # Every turn groups the same blocks, so Spark shuffles them once.
    answers = _totals(blocks.groupBy("block").applyInPandas(first, ASKED))
    for turn in range(1, order - 1):
        more = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(further(turn), ASKED)
        answers = answers.unionByName(_totals(more))
    return answers


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, shards: int | None = None) -> DataFrame:
    """Mean log score per word of each whole text under counts of the whole corpus.

    A word scores the share of its n-gram among those that begin alike, with up to ``order`` - 1 words before it. If the n-gram
    occurs nowhere else, it scores ``BACKOFF`` times the score with one word less before it, down to its share of all words. Each
    occurrence is left out of its own counts; a word seen only once counts as half an occurrence. A text's first word isn't scored.
    Returns ``id_col``, ``n_words`` and ``log_score``, which is null for texts
    with fewer than two words, null and empty ones included. Every row gives a row, repeated ids too.
    Words are divided by ASCII white space and compared after lower-casing A-Z. N-grams are compared by ``KEY_BITS`` bits of a hash.
    ``shards`` is the number of count tables, which by default grows with the corpus. ``docs`` should be read from stored files,
    as rows that come in another order when a lost part is made again would not fit their counts.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    corpus = texts.select(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    blocks = _blocks(texts)
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), corpus // SHARD_WORDS)

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        asked = Ngrams(row, _known(answers, order - 1), order - 2)
        totals = asked.totals
        (every, at), *longer = asked.levels
        seen = totals[0][at]  # how often what ends at each place occurs, from words upwards
        scores = np.maximum(seen - 1, 0.5) / max(corpus, 1)
        place = np.arange(len(every)) - np.repeat(np.cumsum(asked.sizes) - asked.sizes, asked.sizes)
        for k, (ends, at) in enumerate(longer, start=1):
            count = np.ones(len(seen))
            count[ends] = totals[max(k - 1, 0)][at]
            often = np.flatnonzero(count > 1)
            scores = np.where(place >= k, BACKOFF * scores, scores)
            scores[often] = (count[often] - 1) / (seen[often - 1] - 1)
            seen = count
        scored = np.flatnonzero(place > 0)
        text = np.repeat(np.arange(len(asked.sizes)), asked.sizes)[scored]
        sums = np.bincount(text, np.log(scores[scored]), len(asked.sizes))
        means = pd.Series(sums / np.maximum(asked.sizes - 1, 1)).where(asked.sizes > 1)
        return pd.DataFrame({"id": row.ids, "n_words": asked.sizes, "log_score": means})

    scored = blocks.groupBy("block").cogroup(_answers(blocks, shards, order).groupBy("block")).applyInPandas(score, "id string, n_words long, log_score double")
    return scored.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words",
                         F.when(~F.isnan("log_score"), F.col("log_score")).alias("log_score"))
