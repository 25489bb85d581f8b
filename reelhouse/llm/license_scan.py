"""Find licence notices and evaluate licence expressions in whole texts.

One Aho-Corasick automaton finds every notice phrase and identifier tag in a single pass. What
follows a tag is read as a licence expression by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import LOWER, utf8

NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further notice phrases and what they point to. Words stand as they are scanned: addresses and hyphenated names fall apart.
MORE_NOTICES = {
    "academic free license": "afl",
    "affero general public license": "agpl",
    "apache license": "apache",
    "apache license version 2 0": "apache-2.0",
    "artistic license": "artistic",
    "boost software license": "bsl-1.0",
    "bsd license": "bsd",
    "business source license": "busl",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "common development and distribution license": "cddl",
    "creative commons": "creative-commons",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creativecommons org licenses by": "cc-by",
    "creativecommons org licenses by nc": "cc-by-nc",
    "creativecommons org licenses by nd": "cc-by-nd",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creativecommons org publicdomain zero": "cc0",
    "eclipse public license": "epl",
    "elastic license": "elastic",
    "european union public licence": "eupl",
    "for non commercial use only": "noncommercial",
    "for personal use only": "noncommercial",
    "free documentation license": "gfdl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "neither the name of the copyright holder": "bsd-3-clause",
    "no part of this publication may be reproduced": "proprietary",
    "open data commons attribution license": "odc-by",
    "open database license": "odbl",
    "open font license": "ofl",
    "open government licence": "ogl",
    "open software license": "osl",
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "proprietary and confidential": "proprietary",
    "public domain": "public-domain",
    "python software foundation license": "psf",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "server side public license": "sspl",
    "the unlicense": "unlicense",
    "universal permissive license": "upl",
    "zlib license": "zlib",
}
# Tags that a licence expression follows, as words and as they are written.
TAGS = {"spdx license identifier": r"spdx-license-identifier", "license expression": r"license-expression"}

# How freely text under a licence may be used, from 0 to 1, by the start of the identifier.
FREEDOM = {
    "0bsd": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "wtfpl": 1.0,
    "afl": 0.9, "apache": 0.9, "artistic": 0.8, "bsd": 0.9, "bsl": 0.9, "isc": 0.9, "mit": 0.9, "ncsa": 0.9, "psf": 0.9, "python": 0.9, "upl": 0.9, "zlib": 0.9,
    "cc-by": 0.8, "odc-by": 0.8, "ogl": 0.8, "ofl": 0.7,
    "cddl": 0.6, "creative-commons": 0.6, "epl": 0.6, "eupl": 0.5, "mpl": 0.6,
    "cc-by-sa": 0.5, "gfdl": 0.5, "lgpl": 0.5, "odbl": 0.5, "gpl": 0.4, "osl": 0.4, "agpl": 0.3,
    "busl": 0.2, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "elastic": 0.2, "sspl": 0.2, "noncommercial": 0.1,
    "licenseref": 0.1, "proprietary": 0.0, "reserved": 0.0,
}
UNKNOWN = 0.3

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
SEPARATORS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in LOWER)
SPACES = re.compile(rb"  +")
EXPRESSION = re.compile(r"[^\w\n(]*((?:[\w.+-]+|[() ])+)")
TOKEN = re.compile(r"[()]|[\w.+-]+")


def freedom(label: str) -> float:
    """How freely text with this label may be used; the longest known start of the label decides."""
    known = [k for k in FREEDOM if label.startswith(k)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[float, list[str]]:
    """Value and identifiers of a licence expression, such as ``(mit or gpl-2.0) and cc-by-4.0``.

    ``or`` takes the freer side and ``and`` the stricter one. ``with`` adds an exception, which
    leaves the licence's value. Reading stops where the text no longer continues an expression, so prose after
    a tag is not taken for identifiers. Without any identifier the value is 0.
    """
    values: list[float] = []
    operators: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": left}[operator])

    operand_next = True
    for token in (m[0] for m in TOKEN.finditer(expression)):
        if operand_next:
            if token == "(":
                operators.append(token)
            elif token in PRECEDENCE or token == ")":
                break
            else:
                values.append(freedom(token))
                if not operators or operators[-1] != "with":
                    names.append(token.strip("."))
                operand_next = False
        elif token in PRECEDENCE:
            while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE[token]:
                apply()
            operators.append(token)
            operand_next = True
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    while operators and operand_next:  # brackets and an operator that nothing follows
        operand_next = operators.pop() == "("
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return (values[0] if values else 0.0), names


def automaton(notices: Mapping[str, object]) -> ahocorasick.Automaton:
    """Finds whole words only, as every pattern begins and ends with the space between words."""
    found = ahocorasick.Automaton()
    for phrase, label in notices.items():
        # The automaton reads bytes as Latin-1 characters.
        found.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase.count(" "), label))
    found.make_automaton()
    return found


def scan(text: bytes, found: ahocorasick.Automaton) -> tuple[int, list[tuple[int, object]]]:
    """Number of words and (first word, label) of each phrase, in order of the phrases' ends."""
    words = b" " + SPACES.sub(b" ", text.translate(SEPARATORS)).strip(b" ") + b" "
    if len(words) == 2:
        return 0, []
    places, seen, at = [], 0, 0
    for end, (gaps, label) in found.iter(words.decode("latin-1")):
        seen += words.count(b" ", at, end)  # end is the space after the phrase's last word
        at = end
        places.append((seen - 1 - gaps, label))
    return words.count(b" ") - 1, places


def scan_licences(docs: DataFrame, text_col: str = "text", notices: Mapping[str, str] = NOTICES,
                  more_notices: Mapping[str, str] = MORE_NOTICES) -> DataFrame:
    """Add what each whole text says about its licence.

    Adds ``n_words``, ``n_base`` (places of the phrases in ``notices``), ``first_word`` and
    ``last_word`` (smallest and largest start of such a place, null without one),
    ``base_labels``, ``labels`` (also from ``more_notices`` and licence expressions; both distinct, sorted and
    comma-joined) and ``score``. The score is how freely the text may be used, from 0 to 1: the strictest of its
    notices and expressions, or 0 when it names none. Words are runs of digits, letters and
    non-ASCII characters after lower-casing A-Z. Null and empty texts have no words and no labels.
    """
    base, extra = dict(notices), dict(more_notices)

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def licence(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagged = {p: (False, x) for p, x in extra.items()} | {p: (True, x) for p, x in base.items()} | {t: (False, None) for t in TAGS}
        found = automaton(tagged)
        tag = re.compile(rf"(?:{'|'.join(TAGS.values())})\s*:")
        for texts in batches:
            rows = []
            for text in utf8(texts):
                n_words, places = scan(text, found)
                starts = [word for word, (is_base, _) in places if is_base]
                base_labels = {x for _, (is_base, x) in places if is_base}
                labels = {x for _, (_, x) in places if x}
                values = [freedom(x) for x in labels]
                if any(x is None for _, (_, x) in places):
                    lower = text.translate(LOWER).decode("utf-8", "replace")
                    for match in tag.finditer(lower):
                        if expression := EXPRESSION.match(lower, match.end()):
                            value, names = evaluate(expression[1])
                            if names:
                                labels.update(names)
                                values.append(value)
                rows.append((n_words, len(starts), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base_labels)), ",".join(sorted(labels)), min(values, default=0.0)))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    found = "licence_found"
    while found in docs.columns:
        found += "_"
    out = docs.withColumn(found, licence(F.col(text_col).cast("string")))
    return out.withColumns({c: F.col(f"{found}.{c}") for c in (
        "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")}).drop(found)
