"""Find licence statements in texts with ordered signature rules.

A rule is a regular expression over the lower-case words of a text, with a
keyword, a label and a priority. A text is looked at only if it holds what some
rule needs; then every word that can begin a statement opens a short window,
and a rule is tried there only if the window holds its keyword. A match whose
licence name lies inside the name of one of at least its own priority is
suppressed; the words that lead to a name don't count, so several licences named
in one statement all stay.

Everything is built from column functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence families: label, names as lower-case words, versions.
FAMILIES = [
    ("agpl", "gnu affero general public license|affero general public license|gnu agpl|agpl", "1.0 3.0"),
    ("lgpl", "gnu lesser general public license|gnu library general public license|lesser general public license|gnu lgpl|lgpl", "2.0 2.1 3.0"),
    ("gfdl", "gnu free documentation license|free documentation license|gfdl", "1.1 1.2 1.3"),
    ("gpl", "gnu general public license|general public license|gnu gpl|gpl", "1.0 2.0 3.0"),
    ("apache", "apache software license|apache license|apache", "1.0 1.1 2.0"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives|creative commons attribution noncommercial noderivs|cc by nc nd", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike|cc by nc sa", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "creative commons attribution noncommercial|cc by nc", "2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "creative commons attribution noderivatives|creative commons attribution noderivs|cc by nd", "2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "creative commons attribution sharealike|creative commons attribution share alike|cc by sa", "2.0 2.5 3.0 4.0"),
    ("cc-by", "creative commons attribution|cc by", "2.0 2.5 3.0 4.0"),
    ("cc0", "creative commons zero|cc0|cc zero", "1.0"),
    ("mit", "mit license|mit licence|mit|expat license", ""),
    ("mit-0", "mit no attribution license|mit no attribution|mit 0", ""),
    ("bsd-2-clause", "bsd 2 clause|2 clause bsd|simplified bsd|two clause bsd", ""),
    ("bsd-3-clause", "bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd|three clause bsd", ""),
    ("bsd-4-clause", "bsd 4 clause|original bsd|four clause bsd", ""),
    ("0bsd", "zero clause bsd|bsd zero clause|0bsd", ""),
    ("bsd", "bsd license|bsd licence|bsd style license|berkeley software distribution license|bsd", ""),
    ("mpl", "mozilla public license|mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse public license|epl", "1.0 2.0"),
    ("edl", "eclipse distribution license|edl", "1.0"),
    ("cddl", "common development and distribution license|cddl", "1.0 1.1"),
    ("cpl", "common public license|cpl", "1.0"),
    ("eupl", "european union public licence|european union public license|eupl", "1.0 1.1 1.2"),
    ("isc", "isc license|isc", ""),
    ("zlib", "zlib libpng license|zlib license|zlib", ""),
    ("boost", "boost software license|bsl", "1.0"),
    ("artistic", "artistic license", "1.0 2.0"),
    ("unlicense", "the unlicense|unlicense", ""),
    ("wtfpl", "do what the fuck you want to public license|wtfpl", "1.0 2.0"),
    ("afl", "academic free license|afl", "2.1 3.0"),
    ("osl", "open software license|osl", "2.1 3.0"),
    ("ofl", "sil open font license|open font license|ofl", "1.0 1.1"),
    ("ncsa", "university of illinois ncsa open source license|ncsa", ""),
    ("psf", "python software foundation license|psf license|psf", "2.0"),
    ("php", "php license", "3.0 3.01"),
    ("ruby", "ruby license", ""),
    ("postgresql", "postgresql license", ""),
    ("openssl", "openssl license", ""),
    ("ms-pl", "microsoft public license|ms pl", ""),
    ("ms-rl", "microsoft reciprocal license|ms rl", ""),
    ("odbl", "open database license|odbl|odc odbl", "1.0"),
    ("odc-by", "open data commons attribution license|odc by", "1.0"),
    ("pddl", "public domain dedication and license|pddl", "1.0"),
    ("ogl", "open government licence|ogl uk", "1.0 2.0 3.0"),
    ("upl", "universal permissive license|upl", "1.0"),
    ("cecill", "cecill license|cecill free software license|cecill", "2.0 2.1"),
    ("busl", "business source license|busl", "1.1"),
    ("sspl", "server side public license|sspl", "1.0"),
    ("elastic", "elastic license", "2.0"),
    ("vim", "vim license", ""),
    ("w3c", "w3c software notice and license|w3c license", ""),
    ("x11", "x11 license", ""),
    ("all-rights-reserved", "proprietary license|commercial license", ""),
]

#: Phrases that always count, wherever their words stand one after another, and their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences that stand in the texts of licences, from a telling word on, and the licences they belong to.
SENTENCES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software", "boost-1.0"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee", "isc"),
    ("permission to use copy modify and distribute this software for any purpose with or without fee", "isc"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("redistributions in binary form must reproduce the above copyright notice", "bsd"),
    ("endorse or promote products derived from this software without specific prior written permission", "bsd-3-clause"),
    ("acknowledgement this product includes software developed by the university of california", "bsd-4-clause"),
    ("applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "apache-2.0"),
    ("redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribute it and or modify it under the terms of the gnu lesser general public license", "lgpl"),
    ("redistribute it and or modify it under the terms of the gnu affero general public license", "agpl"),
    ("redistribute it freely subject to the following restrictions", "zlib"),
    ("unencumbered software released into the public domain", "unlicense"),
    ("waived all copyright and related or neighboring rights", "cc0"),
    ("waived all copyright and related or neighbouring rights", "cc0"),
]

_VERBS = "licensed|licenced|released|distributed|available|published|provided|covered"
#: Words that can stand between "under" and a licence, besides numbers and the names of other licences.
_BETWEEN = "|".join(sorted({*"a an the terms conditions of and or either both any following standard permissive open source version v".split(),
                            "licenses", "licences", *(w for _, names, _ in FAMILIES for w in names.replace("|", " ").split())}))
#: Statements around a name: pattern before it, the words it can begin with, priority (1 wins), certainty.
STATEMENTS = [
    ("spdx license identifier ", ["spdx"], 1, 1.0),
    (f"(?:dual )?(?:{_VERBS}) (?:\\S+ ){{0,3}}(?:under|subject to|by the terms of) (?:(?:{_BETWEEN}|v?[0-9]+) ){{0,6}}?",
     ["dual", *_VERBS.split("|")], 1, 0.95),
    ("", [], 2, 0.8),
]
BASE_PRIORITY, BASE_CERTAINTY = 3, 0.6
SENTENCE_PRIORITY, SENTENCE_CERTAINTY = 1, 0.9
WINDOW = 24

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _stands_alone(name: str) -> bool:
    """Whether a name counts without a statement around it."""
    return "licen" in name or name.startswith(("cc ", "creative", "gpl", "lgpl", "agpl"))


def can_match(text: Column) -> Column:
    """Whether a text holds what some rule needs: a name that stands alone, an SPDX tag, a verb that leads to a name, or
    the beginning of a sentence.

    Plain searches for single words come first, as most texts hold none of them. Here all letters are folded, not only
    A-Z: that is faster, and can only let more texts through.
    """
    names = [n for _, family, _ in FAMILIES for n in family.split("|")]
    marks, verbs = ["licen", "gpl", "spdx"], _VERBS.split("|")
    pairs = sorted({" ".join(n.split()[:2]) for n in [*filter(_stands_alone, names), *BASE_PHRASES]
                    if not any(mark in n for mark in marks)} | {" ".join(s.split()[:4]) for s, _ in SENTENCES})

    def spaced(phrases: list[str]) -> str:
        return "(?:" + "|".join(phrases).replace(" ", _GAP) + ")"

    stated = f"{spaced(verbs)}{_GAP}(?:{WORD}{_GAP}){{0,3}}(?:under|subject|by){_GAP}(?:{WORD}{_GAP}){{0,9}}{spaced(names)}"

    def holds(small: Column) -> Column:
        def any_of(words: list[str]) -> Column:
            return reduce(or_, (F.contains(small, F.lit(w)) for w in words))
        return (any_of(marks) | (any_of(sorted({p.split()[0] for p in pairs})) & small.rlike(spaced(pairs)))
                | (any_of(verbs) & small.rlike(stated)))

    return F.exists(F.array(F.lower(text)), holds)


def signature_rules() -> tuple[list[tuple[str, str, str, int, float, bool]], list[str]]:
    """All rules (keyword, pattern, label, priority, certainty, base) and the words a match can begin with.

    Group 1 of a pattern is the licence name with its version.
    Each name of a family gives a rule on its own and one in each kind of statement, with and without version.
    A bare abbreviation is only a rule inside a statement.
    """
    rules, leads = [], set()
    for before, begins, priority, certainty in STATEMENTS:
        leads.update(begins)
        for label, names, versions in FAMILIES:
            own = [n for n in names.split("|") if before or _stands_alone(n)]
            if not before:
                leads.update(n.split()[0] for n in own)
            for keyword in sorted({max(n.split(), key=lambda w: (w not in ("license", "public"), len(w))) for n in own}):
                same = "|".join(sorted((n for n in own if keyword in n.split()), key=len, reverse=True))
                named = f"^{before}((?:{same})"
                rules.append((keyword, f"{named})(?= )", label, priority, certainty, False))
                for version in versions.split():
                    whole, _, part = version.partition(".")
                    number = f"{whole}(?: 0)?" if part == "0" else f"{whole} {part}"
                    rules.append((keyword, f"{named}(?:v|(?: license)?(?: international)?(?: (?:version|ver|v))? v?){number})(?= )",
                                  f"{label}-{version}", priority, certainty, False))
                    leads.update(f"{n}v{whole}" for n in own if not before and " " not in n)
    for sentence, label in SENTENCES:
        leads.add(sentence.split()[0])
        rules.append((sentence, f"^({sentence})(?= )", label, SENTENCE_PRIORITY, SENTENCE_CERTAINTY, False))
    for phrase, label in BASE_PHRASES.items():
        leads.add(phrase.split()[0])
        rules.append((phrase, f"^({phrase})(?= )", label, BASE_PRIORITY, BASE_CERTAINTY, True))
    return rules, sorted(leads)


def licence_statements(text: Column) -> Column:
    """All matches in a text column: an array of (start, name, stop, label, priority, certainty, base, kept), by place.

    ``start``, ``name`` (where the licence name begins) and ``stop`` count words from 0, ``stop`` excluded. ``kept`` is false for suppressed matches.
    Null and empty texts have none.
    """
    rules, leads = signature_rules()
    table = F.array(*(F.struct(F.lit(k).alias("keyword"), F.lit(p).alias("pattern"), F.lit(label).alias("label"),
                               F.lit(n).alias("priority"), F.lit(c).alias("certainty"), F.lit(b).alias("base"))
                      for k, p, label, n, c, b in rules))
    words = F.when(can_match(text), F.regexp_extract_all(F.translate(text, _CAPITALS, _SMALL), F.lit(WORD), F.lit(0))) \
        .otherwise(F.array().cast("array<string>"))

    def matches(start: Column, window: Column) -> Column:
        def match(rule: Column) -> Column:
            found = F.call_function("regexp_extract", window, rule["pattern"], F.lit(0))
            name = F.call_function("regexp_extract", window, rule["pattern"], F.lit(1))
            stop = start + F.size(F.split(found, " "))
            return F.struct(start.alias("start"), (stop - F.size(F.split(name, " "))).alias("name"), stop.alias("stop"),
                            rule["label"].alias("label"), rule["priority"].alias("priority"),
                            rule["certainty"].alias("certainty"), rule["base"].alias("base"))
        return F.transform(F.filter(table, lambda r: F.contains(window, r["keyword"]) & F.regexp_like(window, r["pattern"])),
                           match)

    def at_beginnings(words: Column) -> Column:
        begins = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                          lambda w: w["word"].isin(leads))
        return F.filter(F.transform(begins, lambda b: matches(
            b["at"], F.concat(F.array_join(F.slice(words, b["at"] + 1, WINDOW), " "), F.lit(" ")))), lambda m: F.size(m) > 0)

    def judged(places: Column) -> Column:
        """A match reaches ``WINDOW`` words at most, so only as many places on each side can hold a name around its own."""
        def around(m: Column, i: Column) -> Column:
            nearby = F.slice(places, F.greatest(i - WINDOW + 2, F.lit(1)), F.lit(2 * WINDOW - 1))
            return F.exists(F.flatten(nearby), lambda o: (o["name"] <= m["name"]) & (o["stop"] >= m["stop"])
                            & (o["priority"] <= m["priority"]) & (
                (o["name"] < m["name"]) | (o["stop"] > m["stop"]) | (o["priority"] < m["priority"])
                | (o["label"] < m["label"]) | ((o["label"] == m["label"]) & (o["start"] < m["start"]))))
        return F.flatten(F.transform(places, lambda found, i: F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), m["name"].alias("name"), m["stop"].alias("stop"), m["label"].alias("label"), m["priority"].alias("priority"),
            m["certainty"].alias("certainty"), m["base"].alias("base"), (~around(m, i)).alias("kept")))))

    # A one-element array names a value, so that it is worked out once.
    places = F.transform(F.array(words), at_beginnings)
    return F.transform(places, judged)[0]


def scan_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every document, where its plain phrases stand, and how certain the best match is."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                        licence_statements(text).alias("found"))
    base = F.filter("found", lambda m: m["base"])
    starts = F.transform(base, lambda m: m["start"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), labels(base).alias("base_labels"),
        labels(F.filter("found", lambda m: m["base"] | m["kept"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["certainty"])), F.lit(0.0)).cast("double").alias("score"))
