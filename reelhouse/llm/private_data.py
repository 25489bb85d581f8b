"""Find personal data, and terms that give away whom a text is about.

Identifiers such as e-mail addresses are found by pattern. A term in the same text can reveal one even
when the identifier itself is removed. How strongly it does is estimated from the corpus: of all
different texts with the term, the share that names the same identifier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import new_run_dir

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits, as it would have begun at the run's start.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
NOT_DIGITS = re.compile(r"[^0-9]")
TERMS_AT_ONCE = 200_000


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap; time grows with the text's length only."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier, by kind and then by start; ends are exclusive."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p := x.lstrip("0")) < 4 and int(p or 0) < 256 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def terms_outside(text: str, spans: list[tuple[str, int, int]]) -> set[str]:
    """Words of a text, in lower case, that stand outside of its identifiers."""
    words, done = set(), 0
    for start, end in sorted((a, b) for _, a, b in spans):
        words.update(WORD.findall(text, done, max(done, start)))
        done = max(done, end)
    return {w.lower() for w in words.union(WORD.findall(text, done))}


def _searched(texts: DataFrame) -> DataFrame:
    """In how many texts each term occurs, summed up in each task first, and what stands in each text with identifiers.

    Rows have either ``term`` and ``n`` or ``entities`` and ``terms``. The term "" counts all texts.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("term", pa.string()), ("n", pa.int64()), ("entities", pa.list_(pa.string())), ("terms", pa.list_(pa.string()))])
        found: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            none = [None] * len(found)
            return pa.RecordBatch.from_pydict({"term": list(found), "n": list(found.values()), "entities": none, "terms": none}, kinds)

        for batch in batches:
            held = []
            for text in batch.column("text").to_pylist():
                spans = identifiers(text)
                terms = terms_outside(text, spans)
                found.update(terms)
                if spans:
                    held.append((list({text[a:b].lower() for _, a, b in spans}), list(terms)))
            found[""] += batch.num_rows
            none = [None] * len(held)
            yield pa.RecordBatch.from_pydict({"term": none, "n": none, "entities": [e for e, _ in held], "terms": [t for _, t in held]}, kinds)
            if len(found) > TERMS_AT_ONCE:
                yield counts()
                found.clear()
        yield counts()

    return texts.mapInArrow(search, "term string, n long, entities array<string>, terms array<string>")


def revealing_terms(docs: DataFrame, text_col: str = "text", least_share: float = 0.5, least_passages: int = 3) -> DataFrame:
    """Terms that disclose an identifier: (term, entity, together, n, bits).

    A term discloses an identifier when at least ``least_passages`` different texts have both
    and these are at least ``least_share`` of the different texts with the term. Copies of a text count
    once on both sides. ``bits`` is their pointwise mutual information: how much
    seeing the term tells about the identifier. Of identifiers that occur in exactly the same texts, which the same
    terms disclose, only the first is listed. A long list of addresses thus meets its text's terms once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text != ''").distinct()
    path = new_run_dir(spark, "terms_and_identifiers")  # used several times, so texts aren't searched again
    _searched(texts).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    searched = spark.read.parquet(path)
    counts = searched.where("term is not null").groupBy("term").agg(F.sum("n").alias("n"))
    total = counts.where("term = ''").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    named = searched.where("entities is not null")
    pairs = named.select("place", F.explode("entities").alias("entity"))
    # The number of an identifier's texts and the sum of their hashes tell which texts they are.
    spread = (pairs.groupBy("entity").agg(F.count("*").alias("seen"), F.sum(F.xxhash64("place").cast("decimal(38,0)")).alias("texts"))
                   .where(F.col("seen") >= least_passages).groupBy("seen", "texts").agg(F.min("entity").alias("entity")))
    held = pairs.join(spread.select("entity", "seen"), "entity")
    together = (held.join(named.select("place", "terms"), "place").select("entity", "seen", F.explode("terms").alias("term"))
                    .groupBy("entity", "seen", "term").agg(F.count("*").alias("together")).where(F.col("together") >= least_passages))
    return (together.join(counts, "term").where(F.col("together") >= least_share * F.col("n"))
                    .select("term", "entity", "together", "n", F.log2(F.col("together") * total / (F.col("n") * F.col("seen"))).alias("bits")))


def _term_spans(text: str, terms: frozenset[str]) -> list[tuple[str, int, int]]:
    if terms.isdisjoint(w.lower() for w in set(WORD.findall(text))):
        return []
    return [(TERM, *m.span()) for m in WORD.finditer(text) if m[0].lower() in terms]


def find_private_data(docs: DataFrame, text_col: str = "text", least_share: float = 0.5, least_passages: int = 3) -> DataFrame:
    """Add the identifiers and revealing terms of every whole text.

    Adds ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_spans`` (identifiers) and ``spans``
    (also revealing terms), written ``kind:start:end`` in code points with an exclusive end, by kind and then by
    start. Null and empty texts have none. Which terms reveal an identifier is decided by ``revealing_terms`` over all of ``docs``.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "revealing_terms")
    revealing_terms(docs, text_col, least_share, least_passages).select("term").distinct().write.parquet(path)
    terms = spark.read.parquet(path)
    rounds = max(1, -(-terms.count() // TERMS_AT_ONCE))
    names = [f"n_{k}" for k in KINDS]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", base_spans string")
    def base(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [identifiers(text or "") for text in texts]
            counts = [Counter(kind for kind, _, _ in spans) for spans in found]
            yield pd.DataFrame([[c[k] for k in KINDS] + [written(spans)] for c, spans in zip(counts, found, strict=True)], columns=[*names, "base_spans"])

    def revealed(part: int):
        # Terms go out in parts of bounded size, so any number of them is looked for.
        own = terms.where(F.pmod(F.xxhash64("term"), F.lit(rounds)) == part)
        shared = spark.sparkContext.broadcast(frozenset(r["term"] for r in own.collect()))

        @F.pandas_udf("string")
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([written(_term_spans(text or "", shared.value)) for text in texts], dtype=object)

        return F.nullif(find(text), F.lit(""))

    text = F.col(text_col).cast("string")
    held = "private_found"
    while held in docs.columns:
        held += "_"
    out = docs.withColumn(held, base(text))
    return out.withColumns({n: F.col(f"{held}.{n}") for n in [*names, "base_spans"]} | {
        "spans": F.concat_ws(",", F.nullif(F.col(f"{held}.base_spans"), F.lit("")), *[revealed(i) for i in range(rounds)])}).drop(held)


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Replace identifiers by their kind in brackets and remove revealing terms. A null text stays null."""
    @F.pandas_udf("string")
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            yield pd.Series([_redacted(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    return docs.withColumn(text_col, clean(F.col(text_col), F.col(spans_col)))


def _redacted(text: str | None, spans: str | None) -> str | None:
    if not text or not spans:
        return text
    parts, done = [], 0
    for start, end, kind in sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in spans.split(","))):
        if end <= done:
            continue
        parts.append(text[done:start] if start >= done else "")
        if kind != TERM and start >= done:
            parts.append(f"[{kind}]")
        done = end
    return "".join(parts) + text[done:]
