"""Operators against brute-force versions on small odd rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import bpe, exact_dedup, fingerprints, license_scan, lm_scoring, mixing, ngram_join, private_data, quality, warc

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_archive_round_trip(spark, docs, tmp_path):
    pages = docs.withColumn("payload", F.col("text"))
    warc.write_archive(pages, str(tmp_path), "doc_id", "lang", "text", date="2020-01-01T00:00:00Z")
    texts = texts_of(docs)
    first = {t: min(i for i, u in texts.items() if u == t) for t in texts.values()}
    index = warc.read_index(spark, str(tmp_path)).collect()
    assert len(index) == docs.count()
    for r in index:
        text = texts[r["record_id"]].encode()
        assert r["payload_bytes"] == len(text)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(text).digest()).decode()
        own = first[text.decode()]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if own == r["record_id"] else ("revisit", own))
    for r in warc.read_records(spark, str(tmp_path)).collect():
        header, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert block[length:] == b"\r\n\r\n"
        payload = block[:length].partition(b"\r\n\r\n")[2]
        assert payload == (texts[r["record_id"]].encode() if r["record_type"] == "response" else b"")
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == len(first)


def test_short_payloads_are_never_revisits(spark, docs, tmp_path):
    warc.write_archive(docs, str(tmp_path), "doc_id", "lang", "text", least_revisit_bytes=1000)
    revisits = [r for r in warc.read_index(spark, str(tmp_path)).collect() if r["record_type"] == "revisit"]
    assert revisits and all(r["payload_bytes"] >= 1000 for r in revisits)


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_exact_duplicates(docs, keep, best):
    rows = [(r["doc_id"], (r["text"] or "").translate(LOWER)) for r in docs.collect()]
    sizes = Counter(t for _, t in rows)
    found = exact_dedup.exact_duplicates(docs, keep=keep).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        text = texts[r["doc_id"]]
        own = best(i for i, t in rows if t == text)
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (own, sizes[text], own == r["doc_id"], sha256(text))


def test_mixing_stays_within_a_block_of_the_weights(spark):
    sizes = {"a": 4000, "b": 800, "c": 430, None: 300}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 0.5, "b": 0.2, "c": 0.2}
    out = mixing.mix_sources(docs, weights, block_rows=4, rest_weight=0.1).orderBy("position").toPandas()
    assert sorted(out["doc_id"]) == [i for i, _ in rows]
    assert out["position"].is_unique
    blocks = out.drop_duplicates("slot")
    given = weights | {mixing.REST: 0.1}
    for lane, share in blocks.groupby("lane")["target_share"].first().items():
        assert abs(share - given[lane]) < 1e-12
        seen = (blocks["lane"] == lane).cumsum().to_numpy()
        steady = range(500)  # all sources still have blocks
        assert max(abs(seen[i] - share * (i + 1)) for i in steady) < 1


@pytest.mark.parametrize("weights, slots", [
    ({"a": 0.7, "b": 0.2, "c": 0.1}, 100_000), ({str(i): 1 for i in range(300)}, 30_000), ({"large": 0.34} | {str(i): 0.66 / 299 for i in range(299)}, 30_000),
    ({str(i): 1 / (i + 1) ** 1.3 for i in range(50)}, 40_000), ({"a": 1, "b": 1e-4}, 50_000)])
def test_every_prefix_follows_the_weights(weights, slots):
    total = sum(weights.values())
    plan = mixing.schedule(weights, {k: int(slots * w / total) + 2 for k, w in weights.items()})
    assert len(plan) == sum(int(slots * w / total) + 2 for w in weights.values())
    plan = plan[: int(slots * 0.99)]  # all sources still have blocks
    time = np.arange(1, len(plan) + 1)
    for lane, own in plan.groupby("lane"):
        seen = np.bincount(own["slot"], minlength=len(plan)).cumsum()
        assert np.abs(seen - time * weights[lane] / total).max() < 1 + 1e-6
        assert own["block"].tolist() == list(range(len(own)))


def test_others_share_the_slots_of_a_source_that_ran_out():
    plan = mixing.schedule({"a": 8, "b": 1, "c": 1}, {"a": 4, "b": 50, "c": 50})
    tail = plan[plan["slot"] >= 10]
    assert (tail["lane"] == "b").cumsum().sub((tail["lane"] == "c").cumsum()).abs().max() <= 1


def test_licence_scan(distinct_docs):
    texts = texts_of(distinct_docs)
    for r in license_scan.scan_licences(distinct_docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r["doc_id"]].translate(LOWER))
        places = [(i, label) for phrase, label in license_scan.NOTICES.items() for i in range(len(words))
                  if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert {x for _, x in places} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


@pytest.mark.parametrize("expression,value,names", [
    ("mit or gpl-2.0", 0.9, ["mit", "gpl-2.0"]),
    ("(mit or gpl-2.0) and cc-by-4.0", 0.8, ["mit", "gpl-2.0", "cc-by-4.0"]),
    ("mit or gpl-2.0 and cc-by-4.0", 0.9, ["mit", "gpl-2.0", "cc-by-4.0"]),
    ("gpl-2.0 with classpath-exception-2.0", 0.4, ["gpl-2.0"]),
    ("mit and", 0.9, ["mit"]), ("mit or ((", 0.9, ["mit"]), ("(", 0.0, []), ("", 0.0, []), (")", 0.0, []), ("(mit", 0.9, ["mit"]),
])
def test_licence_expressions(expression, value, names):
    assert license_scan.evaluate(expression) == (value, names)


def test_licence_expression_after_a_tag(spark):
    texts = ["x\n# SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode", "Name: x\nLicense-Expression: GPL-3.0-only WITH GCC-exception-3.1\n", "SPDX-License-Identifier:"]
    rows = license_scan.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in rows] == [("apache-2.0,mit", 0.9), ("gpl-3.0-only", 0.4), ("", 0.0)]


def test_notices_in_addresses_and_headers(spark):
    texts = {"see https://creativecommons.org/licenses/by-nc/4.0/": "cc-by,cc-by-nc", "Licensed under the Apache License, Version 2.0 (the": "apache,apache-2.0",
             "Redistribution and use in source and binary forms, with": "bsd", "GNU Lesser General Public License": "gpl,lgpl", "an apache licensed helicopter": ""}
    rows = license_scan.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: r["labels"] for r in rows} == texts


def linked_groups(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sets, group


def test_similar_groups(spark, docs):
    sets, group = linked_groups(docs)
    for r in ngram_join.similar_groups(docs).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]])


def test_similar_groups_of_many_sizes(spark):
    """Texts of 1 to 700 words, each with copies that have more and more words replaced."""
    rows = []
    for n in (1, 2, 4, 5, 6, 8, 9, 13, 24, 40, 75, 130, 260, 330, 700):
        for edits in range(0, 9):
            words = [f"t{n}w{i}" for i in range(n)]
            for e in range(edits):
                words[(e * 37 + 11) % n] = f"edit{edits % 4}x{e}"
            rows.append((len(rows), " ".join(words[: n - edits // 3] if n > 9 else words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets, group = linked_groups(docs)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_groups(docs).collect()}
    assert found == group


def test_bpe_matches_the_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    texts = texts_of(docs)
    for r in bpe.round_trip(docs, VOCABULARY).collect():
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert r["decoded_sha256"] == sha256(library.decode(ids, skip_special_tokens=False))


def test_bpe_of_a_very_long_run_of_letters():
    # Made-up text: no two of its first 2**20 letters merge, those after them do.
    text = "Q" * (2**20 + 1) + "international"
    ids, counts = bpe.Vocabulary(VOCABULARY).encode([text])
    assert ids.tolist() == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert counts.tolist() == [len(ids)]


def test_bpe_of_a_long_run_that_merges_all_over():
    # Made-up text, as an encoded picture in a page would be.
    text = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=300_000))
    ids, _ = bpe.Vocabulary(VOCABULARY).encode([text])
    assert ids.tolist() == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids


def test_bpe_keeps_texts_with_nul_apart():
    texts = ["x.\0.", "y.", "x\0", "x", "\0\0", "\0"]
    library = Tokenizer.from_file(VOCABULARY)
    ids, counts = bpe.Vocabulary(VOCABULARY).encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_bpe_arrays_decode_to_the_text(docs):
    texts = texts_of(docs)
    encoded = bpe.encode_texts(docs, VOCABULARY).select("doc_id", "token_ids")
    assert all(r["text"] == texts[r["doc_id"]] for r in bpe.decode_ids(encoded, VOCABULARY).collect())


def test_fingerprints_survive_edits(spark):
    text = " ".join(f"{i * i} sheep" for i in range(400))
    pairs = [(text, text), (text, "new start " + text), (text, text[:1500] + "!" + text[1500:]), (text, text[:2000] + "z" * 1000), (text, "other words " * 90), ("", ""), ("", text), (None, "")]
    df = spark.createDataFrame(pairs, "a string, b string").withColumns({c: fingerprints.fingerprint(F.col(c)) for c in "ab"})
    found = [r[0] for r in df.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert found[0] == 1 and found[1] > 0.95 and found[2] > 0.95 and 0.3 < found[3] < 0.95 and found[4] < 0.05
    assert found[5:] == [1, 0, 1]


def test_comparing_in_one_pass_equals_single_steps(spark, docs):
    a, b, c = F.col("text"), F.upper("text"), F.substring("text", 100, 900)
    one = docs.select("doc_id", fingerprints.compare(a, b, c).alias("c")).select("doc_id", "c.*")
    prints = docs.select("doc_id", *[fingerprints.fingerprint(x).alias(n) for x, n in ((a, "a"), (b, "b"), (c, "c"))])
    steps = prints.select("doc_id", F.array("a", "b", "c"), F.array(*[fingerprints.likeness(F.col("a"), F.col(n)) for n in "bc"]))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, steps.collect()))
    assert docs.where("false").select(fingerprints.compare(a, b)).count() == 0


def test_fingerprint_does_not_depend_on_the_batch(docs):
    alone = {r["doc_id"]: list(fingerprints.chunk_sets([(r["text"] or "").encode()]))[0] for r in docs.collect()}
    for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect():
        assert (fingerprints._keys(r["f"]) == alone[r["doc_id"]]).all()


def test_quality_separates_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    half = F.xxhash64("doc_id") % 2 == 0
    trusted = docs.join(labels.where((F.col("quality") == 1) & (F.col("toxic") == 0) & half), "doc_id")
    out = quality.classify(docs, trusted).join(labels.where(~half), "doc_id").toPandas()
    assert (out["accepted"] == (out["quality"] == 1)).mean() > 0.95
    assert out.loc[(out["quality"] == 1) & (out["toxic"] == 0), "accepted"].mean() > 0.98


def plain_kneser_ney(texts):
    """Probability function of an interpolated modified Kneser-Ney trigram model, written out with dictionaries."""
    edge, repeat = quality.EDGE, quality.REPEAT
    grams = Counter()

    def symbols(text):
        out, last = [edge, edge], None
        for word in re.finditer("[\x21-\U0010ffff]+|[\x00-\x20]+", text):
            codes = [ord(c) for c in word[0]]
            if codes[0] > 32:
                codes[0] = repeat if word[0] == last else codes[0]
                last = word[0]
            out += codes
        return out

    for text in texts:
        s = symbols(text)
        grams.update(zip(s, s[1:], s[2:], strict=False))
    levels = [grams]
    for _ in range(2):
        levels.append(Counter(g[1:] for g in levels[-1]))

    def level(counts):
        n = [sum(c == k for c in counts.values()) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        d = [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k) if n[k] else 0.5 for k in (1, 2, 3)]
        total, left = Counter(), Counter()
        for g, c in counts.items():
            total[g[:-1]] += c
            left[g[:-1]] += d[min(c, 3) - 1]
        return lambda g: ((counts[g] - d[min(counts[g], 3) - 1]) / total[g[:-1]] if g in counts else 0, left[g[:-1]] / total[g[:-1]] if g[:-1] in total else 1)

    shares = [level(c) for c in levels]

    def probability(g):
        below = probability(g[1:]) if len(g) > 1 else 1 / (len(levels[2]) + 1)
        share, left = shares[3 - len(g)](g)
        return share + left * below

    return symbols, probability


def test_perplexity_equals_a_plain_model(spark, docs):
    # Made-up texts in several scripts, with repeated words.
    trained = ["the cat saw the the dog", "мама мыла раму", "天地玄黃宇宙洪荒", "a b a b a b", "dog dog dog"]
    asked = [*trained, "the dog saw saw the cat", "мама рама", "天天 玄玄", "zq\x00zq 🙂", "", "x"]
    symbols, probability = plain_kneser_ney(trained)
    model = quality.train(spark.createDataFrame([(t,) for t in trained], "text string"))
    rows = spark.createDataFrame(list(enumerate(asked)), "id long, text string")
    for r in quality.perplexity(rows, model).collect():
        s = symbols(asked[r["id"]])
        logs = [np.log(probability(tuple(s[i - 2 : i + 1]))) for i in range(2, len(s))]
        assert r["n_chars"] == len(logs) and (abs(r["perplexity"] / np.exp(-np.mean(logs)) - 1) < 1e-9 if logs else r["perplexity"] is None)


def test_quality_tells_junk_from_prose_in_a_rare_script(spark):
    # Made-up texts: many in Latin letters, few in another script; junk has the same letters in random order.
    rng = random.Random(4)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60)] for lang, letters in (("la", "abcdefghilmnoprstu"), ("ka", "აბგდევზთიკლმნოპრსტუ"))}
    prose = lambda lang: " ".join(rng.choices(words[lang], k=60))
    def junk(lang):
        letters = list(prose(lang))
        rng.shuffle(letters)
        return "".join(letters)
    trusted = spark.createDataFrame([(prose("la"),) for _ in range(300)] + [(prose("ka"),) for _ in range(12)], "text string")
    rows = [(i, (junk if i % 5 == 0 else prose)(lang), lang) for i, lang in enumerate(["la"] * 100 + ["ka"] * 50)]
    found = quality.classify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), trusted).collect()
    assert all(r["accepted"] == (r["doc_id"] % 5 != 0) for r in found)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_scores(docs, order):
    import math
    rows = [(r["doc_id"], [w for w in re.split(r"[\x20\x09-\x0D]+", (r["text"] or "").translate(LOWER)) if w]) for r in docs.collect()]
    seen = Counter(tuple(words[i : i + n]) for _, words in rows for n in range(1, order + 1) for i in range(len(words) - n + 1))
    total = sum(n for gram, n in seen.items() if len(gram) == 1)

    def score(gram):
        if len(gram) == 1:
            return max(seen[gram] - 1, 0.5) / total
        return (seen[gram] - 1) / (seen[gram[:-1]] - 1) if seen[gram] > 1 else lm_scoring.BACKOFF * score(gram[1:])

    def mean(w):
        return round(sum(math.log(score(tuple(w[max(0, i - order + 1) : i + 1]))) for i in range(1, len(w))) / (len(w) - 1), 6) if len(w) > 1 else None

    found = lm_scoring.score_documents(docs, order=order, shards=5 if order == 4 else None).collect()
    assert Counter((r[0], r[1], None if r[2] is None else round(r[2], 6)) for r in found) == Counter((i, len(w), mean(w)) for i, w in rows)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_identifiers(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda m=m: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda d=digits: 16 <= len(d) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0,
                "phone": lambda d=digits: 8 <= len(d) <= 15}[kind]():
                found.append((kind, *m.span()))
    return found


def test_identifiers_match_the_patterns(spark, sf001, docs):
    import random
    r = random.Random(5)
    made_up = ["".join(r.choice("a@.b-@_%+12 5()4.") for _ in range(r.randrange(80))) for _ in range(3000)]
    real = [x["text"] for x in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in made_up + real + [*texts_of(docs).values(), "4111 1111 1111 1111", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "+1234567 +12345678"]:
        assert private_data.identifiers(text) == plain_identifiers(text)


def test_terms_that_reveal_an_identifier_are_removed(spark):
    # Invented people and addresses.
    rows = [(i, f"Note {i} from captain zebulon at z@ship.example about item {i}") for i in range(5)] + [(9, "zebulon sails"), (10, "captain and captain"), (11, "a captain"), (12, "the captain"), (13, "captain now"), (14, "captain then"), (15, "captain here"), (16, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = private_data.find_private_data(docs)
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert spans[9] == "term:0:7" and spans[10] == "" and spans[16] == ""
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(found).collect()}
    assert "zebulon" not in clean[0] and "[email]" in clean[0] and clean[16] is None


def test_terms_are_found_in_copied_texts(spark):
    # Invented people and addresses.
    notes = [f"Note {i} from zebulon at z@ship.example" for i in range(3)]
    docs = spark.createDataFrame([(t,) for t in notes * 10], "text string")
    found = {r["term"]: (r["together"], r["n"]) for r in private_data.revealing_terms(docs).collect()}
    assert found["zebulon"] == (3, 3)


def test_short_terms_far_from_an_identifier_are_found(spark):
    # Invented people and addresses.
    far = " ".join(["the sea is wide"] * 30)
    rows = [(f"Kim {far} {i} k@ship.example",) for i in range(3)] + [(f"{far} {i}",) for i in range(9)]
    found = {r["term"] for r in private_data.revealing_terms(spark.createDataFrame(rows, "text string")).collect()}
    assert found == {"kim"}


def test_many_identifiers_of_the_same_texts_count_as_one(spark):
    # Made-up logs: the same 400 addresses and the same 300 words in each of three texts, a name in two of them.
    lines = [f"10.0.{i // 200}.{i % 200} {''.join(chr(97 + int(d)) for d in str(i + 1000))}" for i in range(400)]
    texts = [" ".join(lines) + f" {name}" for name in ("anna one", "anna two", "bert three")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = private_data.revealing_terms(docs).collect()
    assert {r["entity"] for r in found} == {"10.0.0.0"} and len(found) == 400 and {(r["together"], r["n"]) for r in found} == {(3, 3)}


def test_empty_tables(spark, no_docs, tmp_path):
    warc.write_archive(no_docs, str(tmp_path), "doc_id", "lang", "text")
    outputs = [warc.read_index(spark, str(tmp_path)), exact_dedup.exact_duplicates(no_docs), mixing.mix_sources(no_docs, {"a": 1.0}),
               mixing.mix_sources(no_docs, mixing.tempered_weights(no_docs)), license_scan.scan_licences(no_docs), ngram_join.similar_groups(no_docs),
               bpe.round_trip(no_docs, VOCABULARY), no_docs.select(fingerprints.fingerprint(F.col("text"))), quality.classify(no_docs, no_docs),
               lm_scoring.score_documents(no_docs), private_data.find_private_data(no_docs)]
    assert all(o.count() == 0 for o in outputs)


def test_rows_are_neither_lost_nor_added(spark, docs):
    n = docs.count()
    outputs = [mixing.mix_sources(docs, {"a": 1.0}), license_scan.scan_licences(docs), quality.classify(docs, docs), private_data.find_private_data(docs)]
    assert [o.count() for o in outputs] == [n] * len(outputs)
