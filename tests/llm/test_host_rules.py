"""Host-level quality rules against a plain version."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelhouse.llm import host_rules


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_measures_match_a_plain_count(spark, docs):
    # Made-up texts: repeats that touch and overlap, lines that differ in spaces, one word many times.
    more = ["a b c d e a b c d e", "a a a a a a a", "x y z x y z x y z x y z q", "line one\nline one\n line one\n\n \nline two\nline two", "## ** a|b <p> & %$",
            "a b c d e f a b c d e g b c d e f h", "é中🙂 é中🙂 é中🙂"]
    rows = docs.select("text").unionByName(spark.createDataFrame([(t,) for t in more], "text string"))
    for r in rows.select("text", host_rules.measures(F.col("text")).alias("m")).collect():
        assert r["m"].asDict() == plain_measures(r["text"]), repr((r["text"] or "")[:80])


def test_one_result_per_row(docs):
    found = host_rules.apply_rules(docs)
    assert found.count() == docs.count()
    for r in found.collect():
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    assert host_rules.apply_rules(docs.where("false")).count() == 0


def plain_rates(hosts):
    """Beta prior by moments, for hosts as (documents, failures)."""
    n, k = [h[0] for h in hosts], [h[1] for h in hosts]
    mean = sum(k) / sum(n)
    within = sum(b * (1 - b / a) for a, b in hosts) / (sum(n) - len(n))
    among = sum(a * (b / a - mean) ** 2 for a, b in hosts) / (len(n) - 1)
    share = (among - within) / ((sum(n) - sum(a * a for a in n) / sum(n)) / (len(n) - 1))
    if share <= 0:
        return [mean] * len(n)
    strength = max(within / share, 1)
    return [(b + strength * mean) / (a + strength) for a, b in hosts]


def test_rates_are_drawn_to_the_mean(spark):
    for hosts in ([(100, 90), (1, 1), (50, 2), (400, 10), (3, 3)], [(10, 5), (10, 5), (20, 10)]):
        rows = spark.createDataFrame([(str(i), n, "r", k) for i, (n, k) in enumerate(hosts)], "host string, n long, rule string, failed long")
        found = {int(r["host"]): r["rate"] for r in host_rules.host_rates(rows).collect()}
        assert all(abs(found[i] - rate) < 1e-12 for i, rate in enumerate(plain_rates(hosts)))


def test_bad_hosts_take_their_good_documents_along(spark):
    # Made-up texts: prose, and a page of signs that fails a rule.
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(40))
    junk = lambda i: " ".join(f"w{i}x{k}###" for k in range(40))
    pages = [("https://www.bad.example:8080/a", junk(i)) for i in range(60)] + [("http://bad.example/b", prose(i)) for i in range(5)]
    pages += [(f"http://good{i % 9}.example/{i}", prose(i + 100)) for i in range(300)] + [("http://small.example/1", junk(999)), ("http://small.example/2", prose(998)), (None, prose(997))]
    docs = spark.createDataFrame([(i, t, u) for i, (u, t) in enumerate(pages)], "doc_id long, text string, url string")
    by_host = defaultdict(Counter)
    for r in host_rules.apply_rules(docs, host_col="url").collect():
        by_host[r["host"]][r["kept"]] += 1
    assert by_host["bad.example"] == {False: 65} and by_host["small.example"] == {False: 1, True: 1} and by_host[None] == {True: 1}
    assert sum(c[True] for h, c in by_host.items() if h and h.startswith("good")) == 300
