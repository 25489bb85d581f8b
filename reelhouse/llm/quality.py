"""Quality classifier: how surprising a text is to a language model trained on trusted texts.

The model is an interpolated modified Kneser-Ney model over character trigrams. Its counts form a Spark table. Texts are
dealt into blocks, each block asks for its distinct n-grams, and a join on these brings what the model says about them back
to the block. No table of the model, however many scripts it covers, is held by a task or the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import pieces, span_hashes
from reelhouse.session import new_run_dir

# Symbols beside the code points: what stands before a text, the start of a word that repeats the one before it, and
# no symbol, which fills up the keys of shorter n-grams.
EDGE, REPEAT, NONE = 0x110001, 0x110002, 0x1FFFFF
BITS = 21  # of a symbol; three of them fit into a long
PAIR, ONE = (1 << 2 * BITS) - 1, (1 << BITS) - 1
PAIRS, ONES = NONE << 2 * BITS, NONE << 2 * BITS | NONE << BITS  # mark the keys of symbol pairs and of single symbols
START = -1  # the key of the model's lowest context
BLOCK_CHARS = 4_000_000
LANGUAGES_SENT = 100_000


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts with two edges before each, and where each text ends."""
    ends = np.cumsum([len(t) + 2 for t in texts])
    codes = np.frombuffer("".join(["\0\0" + t for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    inside = codes > 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    stops = np.flatnonzero(~np.append(inside[1:], False) & inside) + 1
    words = span_hashes(codes.astype(np.uint64), starts, stops)
    # An edge stands between two texts, so only words of one text count as neighbours.
    text = np.searchsorted(ends, starts, side="right")
    codes[starts[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])]] = REPEAT
    begins = np.append(0, ends[:-1])
    codes[begins], codes[begins + 1] = EDGE, EDGE
    return codes, ends


def _trigrams(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-2] << 2 * BITS | symbols[1:-1] << BITS | symbols[2:]


def _trigram_counts(texts: DataFrame) -> DataFrame:
    """How often each trigram occurs in column ``text``; those that run into the next text don't count."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["text"].tolist()
            for a, b in pieces(rows):
                keys = _trigrams(_symbols(rows[a:b])[0])
                key, n = np.unique(keys[keys & ONE != EDGE], return_counts=True)
                yield pd.DataFrame({"key": key, "n": n})

    return texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame, key: Column, context: Column) -> tuple[DataFrame, DataFrame]:
    """Discounted shares of n-grams among those of their context, and the weight each context leaves to shorter ones."""
    at_least = [F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in (1, 2, 3, 4)]
    n1, n2, n3, n4 = (float(x) for x in counts.agg(*at_least).first())
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    # Tiny samples can lack some counts; a discount then stays between none and a whole count.
    d = [min(max(k - (k + 1) * y * b / a, 0.0), float(k)) if a else 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    discount = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
    own = counts.select(key.alias("key"), context.alias("context"), "n", discount.alias("discount"))
    totals = own.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("left"))
    shares = own.join(totals, "context").select("key", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"))
    return shares, totals.select(F.col("context").alias("key"), "left")


def train(texts: DataFrame) -> tuple[DataFrame, float]:
    """Fit on the whole texts in column ``text``: the model's table, and the probability of a symbol it never saw.

    The table has, for each n-gram's ``key``, its ``share`` among those of its context (null if it is only a context) and what it
    leaves to shorter contexts as a context itself (``left``, null if it is none).
    """
    path = new_run_dir(texts.sparkSession, "quality_model")
    _trigram_counts(texts).write.parquet(f"{path}/trigrams")
    trigrams = texts.sparkSession.read.parquet(f"{path}/trigrams")
    # Below the highest order, what counts is in how many different contexts a symbol was seen.
    fewer = lambda counts, mask: counts.groupBy(F.col("key").bitwiseAND(F.lit(mask)).alias("key")).agg(F.count("*").alias("n"))
    pairs = fewer(trigrams, PAIR)
    ones = fewer(pairs, ONE)
    before, key = F.shiftright("key", BITS), F.col("key")
    levels = [_discounted(trigrams, key, before.bitwiseOR(F.lit(PAIRS))),
              _discounted(pairs, key.bitwiseOR(F.lit(PAIRS)), before.bitwiseOR(F.lit(ONES))),
              _discounted(ones, key.bitwiseOR(F.lit(ONES)), F.lit(START).cast("long"))]
    both = None
    for shares, left in levels:
        rows = shares.withColumn("left", F.lit(None).cast("double")).unionByName(left.withColumn("share", F.lit(None).cast("double")))
        both = both.unionByName(rows) if both else rows
    both.groupBy("key").agg(F.max("share").alias("share"), F.max("left").alias("left")).write.parquet(f"{path}/model")
    model = texts.sparkSession.read.parquet(f"{path}/model")
    lowest = model.where(F.col("key") == START).select("left").first()
    return model, (lowest["left"] if lowest else 1.0) / (ones.count() + 1)


def _asked(trigrams: np.ndarray) -> np.ndarray:
    """Keys of all that the probabilities of the trigrams are made of."""
    ends, begins = np.unique(trigrams & PAIR), np.unique(trigrams >> BITS)
    pairs = np.union1d(ends, begins)
    return np.concatenate([np.unique(trigrams), pairs | PAIRS, np.union1d(pairs & ONE, pairs >> BITS) | ONES])


class Answers:
    """What the model says about the n-grams of a block."""

    def __init__(self, rows: pd.DataFrame, unseen: float) -> None:
        rows = rows.sort_values("key")
        self.keys, self.unseen = rows["key"].to_numpy(np.int64), unseen
        self.share, self.left = rows["share"].fillna(0.0).to_numpy(float), rows["left"].fillna(1.0).to_numpy(float)

    def of(self, values: np.ndarray, keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), missing)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, values[at], missing)

    def probability(self, trigrams: np.ndarray) -> np.ndarray:
        share = lambda keys: self.of(self.share, keys, 0.0)
        left = lambda keys: self.of(self.left, keys, 1.0)
        one = share(trigrams & ONE | ONES) + self.unseen
        two = share(trigrams & PAIR | PAIRS) + left(trigrams >> BITS & ONE | ONES) * one
        return share(trigrams) + left(trigrams >> BITS | PAIRS) * two


def _perplexities(texts: list[str], answers: Answers) -> np.ndarray:
    """Perplexity per character of each text; not a number for an empty one."""
    out = [np.empty(0)]
    for a, b in pieces(texts):
        symbols, ends = _symbols(texts[a:b])
        which, distinct = pd.factorize(_trigrams(symbols))
        total = np.append(0.0, np.cumsum(np.log(answers.probability(distinct))[which]))
        sizes = np.diff(ends, prepend=0) - 2
        with np.errstate(invalid="ignore", divide="ignore"):
            out.append(np.exp((total[ends - 2 - sizes] - total[ends - 2]) / sizes))
    return np.concatenate(out)


def perplexity(rows: DataFrame, model: tuple[DataFrame, float]) -> DataFrame:
    """Replace column ``text`` of the rows by ``n_chars`` and ``perplexity`` (null for empty texts).

    Texts are dealt into blocks evenly, whatever their ids, languages and copies, and shuffled once.
    """
    table, unseen = model
    chars = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // BLOCK_CHARS)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int"))
    others = [c for c in rows.columns if c != "text"]

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        texts = block["text"].tolist()
        keys = np.unique(np.concatenate([_asked(_trigrams(_symbols(texts[a:b])[0])) for a, b in pieces(texts)]))
        return pd.DataFrame({"block": block["block"].iloc[0], "key": keys})

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = block["text"].tolist()
        found = _perplexities(texts, Answers(answers, unseen)) if texts else []
        return block[others].assign(n_chars=[len(t) for t in texts], perplexity=found)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    answers = dealt.groupBy("block").applyInPandas(ask, "block int, key long").join(table, "key").select("block", "key", "share", "left")
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, f"{schema}, n_chars long, perplexity double")
    return scored.withColumn("perplexity", F.when(~F.isnan("perplexity"), F.col("perplexity")))


def sample(docs: DataFrame, labelled_ids: DataFrame, id_col: str = "doc_id", bound: int = 20_000) -> DataFrame:
    """Documents to train on: those of up to ``bound`` labelled ids, chosen by hash.

    As their number is bounded, the ids go to the documents and no text is shuffled.
    """
    ids = labelled_ids.select(id_col).where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(bound)
    return docs.join(F.broadcast(ids), id_col, "left_semi")


def classify(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             tolerance: float = 1.5) -> DataFrame:
    """Whether each document is about as predictable as others in its language: one row per row of ``docs``.

    Returns ``id_col``, ``lang_col``, ``text_hash`` (xxhash64 of the text), ``perplexity``, ``threshold`` and ``accepted``.
    ``trusted`` holds the texts to train on, in a column named like ``text_col``. The threshold is
    ``tolerance`` times the median perplexity of all documents in the row's language; null is a
    language too. Short texts get more room, as their perplexity varies more. Null and empty texts have no
    perplexity and aren't accepted. Ids may be null or repeated. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    path = new_run_dir(docs.sparkSession, "perplexities")
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    perplexity(rows, train(trusted.select(text.alias("text")))).write.parquet(path)  # so that texts are scored once
    scored = docs.sparkSession.read.parquet(path)
    medians = scored.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("perplexity", 0.5).alias("median"))
    if medians.count() <= LANGUAGES_SENT:
        medians = F.broadcast(medians)
    room = tolerance * F.exp(2 / F.sqrt(F.greatest(F.col("n_chars"), F.lit(1))))
    threshold = F.col("median") * room
    return scored.join(medians, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("lang").alias(lang_col), "text_hash", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("accepted"))


def accepted_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       tolerance: float = 1.5) -> DataFrame:
    """The rows of ``docs`` that ``classify`` accepts, with all their columns.

    Rows are found again by id, language and text, on which alone the decision rests, so ids may be null or repeated.
    """
    judged = classify(docs, trusted, id_col, text_col, lang_col, tolerance).where(~F.col("accepted"))
    # Hashing the small keys saves sorting the whole texts.
    rejected = judged.select(id_col, lang_col, "text_hash").distinct().hint("shuffle_hash")
    text_hash = F.xxhash64(F.coalesce(docs[text_col].cast("string"), F.lit("")))
    same = docs[id_col].eqNullSafe(rejected[id_col]) & docs[lang_col].eqNullSafe(rejected[lang_col]) & (text_hash == rejected["text_hash"])
    return docs.join(rejected, same, "left_anti")
