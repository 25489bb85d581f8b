"""Quality rules for documents and for the hosts they come from.

Each document is measured and held against simple rules. Failures are then counted by host. A host of few
documents says little about itself, so its failure rates are drawn towards those of all hosts by a beta
prior fitted to the hosts' own spread. Hosts that mostly fail a rule are rejected with all their documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import new_run_dir

WORD, WORD_START = r"[^\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
OTHER_THAN_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
HOSTS_SENT = 500_000

# What makes a document fail, from its measures. The basic rules hold for every host.
BASIC_RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}
FURTHER_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
}
RULES = BASIC_RULES | FURTHER_RULES
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """A 64-bit hash of every ``WINDOW`` consecutive words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _with(hashes, lambda h: F.when(F.size(h) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>")))


def _words_covered(windows: Column) -> Column:
    """How many words lie in windows that occur more than once. Most texts have none, which a hash set tells at once."""
    def starts(ordered: Column) -> Column:
        hash_at = lambda i: F.get(ordered, i)["hash"]
        return F.array_compact(F.transform(ordered, lambda w, i: F.when((w["hash"] == hash_at(i - 1)) | (w["hash"] == hash_at(i + 1)), w["at"])))

    def length(at: Column) -> Column:
        new = F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _with(ordered, lambda o: _with(F.sort_array(starts(o)), length)))


def measures(text: Column) -> Column:
    """Struct of ``MEASURES`` of a text; null counts as empty.

    Words are parted by spaces, tabs and line breaks. ``word_chars`` counts their code points, ``n_lines`` the lines
    with a word, ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the words in five-word windows that
    the text holds twice or more. Windows are compared by a 64-bit hash.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_START))
    by_word = _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.char_length(w)).alias("word_chars"),
        _with(_windows(words), _words_covered).alias("n_repeat_words")))
    by_line = _with(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    symbols = F.char_length(F.regexp_replace(text, OTHER_THAN_SYMBOLS, "")).cast("long")
    return _with(F.struct(by_word.alias("w"), by_line.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"), symbols.alias("n_symbols"),
        m["l"]["n_lines"].alias("n_lines"), m["l"]["n_dup_lines"].alias("n_dup_lines"), m["w"]["n_repeat_words"].alias("n_repeat_words")))


def host_of(address: Column) -> Column:
    """Host of a web address in lower case, without port and leading ``www.``; other names stay as they are."""
    host = F.lower(F.regexp_extract(address.cast("string"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.when(host != "", F.regexp_replace(host, r"^www\.", ""))


def host_rates(failures: DataFrame) -> DataFrame:
    """Shrunken failure rate of every host and rule, from rows (host, n, rule, failed).

    The prior's mean is the rule's rate over all documents. Its strength, in documents, follows from how much more the
    hosts differ than chance alone would make them (the intraclass correlation), and is one document at least.
    Where they differ no more than that, all hosts get the mean.
    """
    by_rule = failures.groupBy("rule").agg(
        F.count("*").alias("hosts"), F.sum("n").cast("double").alias("docs"), F.sum("failed").cast("double").alias("all_failed"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"), F.sum(F.col("failed").cast("double") * F.col("failed") / F.col("n")).alias("explained"))
    mean = F.col("all_failed") / F.col("docs")
    within = F.try_divide(F.col("all_failed") - F.col("explained"), F.col("docs") - F.col("hosts"))
    among = F.try_divide(F.col("explained") - F.col("docs") * mean * mean, F.col("hosts") - 1)
    size = F.try_divide(F.col("docs") - F.col("squares") / F.col("docs"), F.col("hosts") - 1)
    # Strength of the prior: variance within hosts against variance between them; null where there is none between them.
    between = F.greatest(F.try_divide(among - within, size), F.lit(0.0))
    prior = by_rule.select("rule", mean.alias("mean"), F.greatest(F.try_divide(within, between), F.lit(1.0)).alias("strength"),
                           (F.coalesce(between, F.lit(0.0)) > 0).alias("differ"))
    # One row per rule, so that any number of hosts is met by a table of this size.
    rate = F.when(F.col("differ"), (F.col("failed") + F.col("strength") * F.col("mean")) / (F.col("n") + F.col("strength"))).otherwise(F.col("mean"))
    return failures.join(F.broadcast(prior), "rule").select("host", "n", "rule", rate.alias("rate"))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                host_limit: float = 0.5) -> DataFrame:
    """Measure every document, judge its host, and say whether it stays.

    ``host_col`` holds web addresses or plain names of sources. Returns one row per row of ``docs``: ``id_col``, the
    measures, ``failed_rules``, ``base_failed`` (a basic rule failed), ``host``, ``host_rate`` (the highest shrunken
    failure rate of its host) and ``kept``. A document stays if it fails no rule and no rule's rate of its host is over
    ``host_limit``. Documents without a host are judged by themselves. Null texts count as empty and fail. Ids
    are only carried along, so they may be null or repeated. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "host_rules")
    # Texts are read once; hosts are judged from these small rows.
    (docs.select(F.col(id_col).alias("id"), host_of(F.col(host_col)).alias("host"), measures(F.col(text_col)).alias("m"))
         .select("id", "host", "m.*")
         .withColumn("failed_rules", F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()])))
         .write.parquet(f"{path}/documents"))
    measured = spark.read.parquet(f"{path}/documents")
    sums = [F.count_if(F.array_contains("failed_rules", name)).alias(name) for name in RULES]
    by_host = measured.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *sums)
    failures = by_host.select("host", "n", F.inline(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failed")) for name in RULES])))
    host_rates(failures).groupBy("host").agg(F.max("rate").alias("host_rate")).write.parquet(f"{path}/hosts")
    verdicts = spark.read.parquet(f"{path}/hosts")
    # A host may hold a third of all documents. Up to this many verdicts go to the documents; more hosts than that are joined
    # by shuffle, where Spark splits a host that is too large for one task.
    if verdicts.count() <= HOSTS_SENT:
        verdicts = F.broadcast(verdicts)
    good_host = F.coalesce(F.col("host_rate") <= host_limit, F.lit(True))
    return measured.join(verdicts, "host", "left").select(
        F.col("id").alias(id_col), *MEASURES, "failed_rules",
        F.arrays_overlap("failed_rules", F.array(*[F.lit(name) for name in BASIC_RULES])).alias("base_failed"), "host", "host_rate",
        ((F.size("failed_rules") == 0) & good_host).alias("kept"))
