"""License detection in texts with ordered signature rules.

Phrases are found on whole words. Signature rules are regular expressions over the text's words: names and
SPDX identifiers of licenses in the forms in which texts refer to them, and sentences of the licenses
themselves. A rule is tried only where its keyword occurs among the words; a detection inside a longer or
equal one of higher priority is dropped.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.url_rules import LOWER, UPPER

# Everything that separates words, once A-Z are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PUBLISHED = r"licen[sc]e(?: as published by the free software foundation(?: either)?)?(?: version| v)? ?"
# License names as their words are written: label, keyword (how every match begins or what it holds) and expression.
NAMES = [
    ("apache-2.0", "apache", r"apache (?:(?:software )?licen[sc]e(?: version| v)? ?)?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:(?:software )?licen[sc]e(?: version| v)? ?)?1 1"),
    ("mit", "mit", r"mit(?: x11| expat)? licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised) bsd licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|original|old) bsd licen[sc]e"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause"),
    ("gpl-1.0", "gnu general public", rf"gnu general public {PUBLISHED}1"),
    ("gpl-2.0", "gnu general public", rf"gnu general public {PUBLISHED}2"),
    ("gpl-3.0", "gnu general public", rf"gnu general public {PUBLISHED}3"),
    ("lgpl-2.1", "gnu lesser", rf"gnu lesser general public {PUBLISHED}2 1"),
    ("lgpl-3.0", "gnu lesser", rf"gnu lesser general public {PUBLISHED}3"),
    ("agpl-3.0", "gnu affero", rf"gnu affero general public {PUBLISHED}3"),
    ("gpl-1.0", "gpl", r"gpl(?: version)? ?v?1(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "gpl", r"gpl(?: version)? ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"gpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", r"lgpl(?: version)? ?v?2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"lgpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3.0", "agpl", r"agpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("gfdl-1.3", "gnu free documentation", r"gnu free documentation licen[sc]e(?: version| v)?(?: 1 3)?"),
    ("mpl-1.1", "mozilla public", r"mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla public", r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mpl", r"mpl(?: version)? ?v?1 1"),
    ("mpl-2.0", "mpl", r"mpl(?: version)? ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse public", r"eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse public", r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("cddl-1.0", "common development and", r"common development and distribution licen[sc]e(?: version| v)?(?: 1 0)?"),
    ("cddl-1.0", "cddl", r"cddl(?: version| v)?(?: 1 0)?"),
    ("eupl-1.2", "european union public", r"european union public licen[sc]e(?: version| v)?(?: 1 2)?"),
    ("artistic-2.0", "artistic licen", r"artistic licen[sc]e(?: version)? 2(?: 0)?"),
    ("isc", "isc licen", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost-1.0", "boost software", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python-2.0", "python software", r"python software foundation licen[sc]e(?: version)?(?: 2)?"),
    ("ofl-1.1", "sil open font", r"sil open font licen[sc]e(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "database licen", r"open (?:data commons open )?database licen[sc]e"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "public domain", r"public domain"),
]
# Identifiers that are common words or too short to count alone; the words before them tell.
SHORT = {"mit": "mit", "isc": "isc", "zlib": "zlib"}
SHORT_FORMS = [(3, 0.9, f"{verb} under", rf"{verb} under (?:the )?{{}}") for verb in ("licensed", "released", "distributed")] + [
    (2, 0.7, "license", r"license {}")]
# SPDX identifiers, written as labels; those of NAMES and of Creative Commons licenses come from their labels.
IDENTIFIERS = """0bsd afl-3.0 apache-1.0 artistic-1.0 blueoak-1.0.0 bsd-1-clause busl-1.1 cecill-2.1 curl ecl-2.0
    elastic-2.0 eupl-1.1 gfdl-1.2 hpnd lgpl-2.0 lppl-1.3c mit-0 mpl-1.0 ms-pl ms-rl mulanpsl-2.0 ncsa openssl osl-3.0
    pddl-1.0 php-3.01 postgresql psf-2.0 ruby sspl-1.0 unicode-3.0 unicode-dfs-2016 upl-1.0 vim w3c x11 zpl-2.1""".split()
# An identifier follows the tag itself, or an operator or bracket of the tag's expression.
TAGGED = r"{0}(?<= spdx license identifier (?:[a-z0-9 ]{{1,80}} (?:or|and) )?{0})"
# Sentences of the licenses themselves: label, keyword and expression.
WORDINGS = [
    ("mit", "permission is hereby granted free", r"permission is hereby granted free of charge"
     r"(?! to any person (?:or organization|obtaining a copy of the font))(?: to any person obtaining a copy of this software)?"),
    ("boost-1.0", "permission is hereby granted free", r"permission is hereby granted free of charge to any person or organization"),
    ("ofl-1.1", "permission is hereby granted free", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "redistribution and use in", r"redistribution and use in source and binary forms(?: with or without modification)?"),
    ("bsd-3-clause", "neither the name", r"neither the names? (?:\S+ ){1,15}may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("isc", "permission to use copy", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission to use copy", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("zlib", "in no event will", r"in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("apache-2.0", "unless required by applicable", r"unless required by applicable law or agreed to in writing software distributed under the license"),
    ("gpl-2.0", "the licenses for most", r"the licenses for most software are designed to take away your freedom"),
    ("gpl-3.0", "the licenses for most", r"the licenses for most software and other practical works are designed to take away your freedom"),
    ("mpl-2.0", "covered software is provided", r"covered software is provided under this license on an as is basis"),
    ("epl-2.0", "the accompanying program is", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("artistic-1.0", "the intent of this", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("unlicense", "this is free and", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what", r"you just do what the fuck you want to"),
    ("python-2.0", "psf is making python", r"psf is making python available to licensee"),
    ("cc0-1.0", "dedicated the work to", r"dedicated the work to the public domain by waiving all"),
    ("postgresql", "permission to use copy", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
]
# Creative Commons licenses: every permitted combination of terms in every version, short and long form.
TERMS = {"by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
         "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike",
         "by nc nd": "attribution noncommercial noderivatives"}
VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]
# How a license is referred to: priority, share of certainty, and the words around its name.
FORMS = [
    (3, 0.95, r"(?:licensed|released|distributed|published|available|provided|made available)(?: \S+){{0,3}} under (?:the )?(?:terms of (?:the )?)?{}"),
    (2, 0.8, r"(?:subject to|see|under|governed by) (?:the )?(?:terms of (?:the )?)?{}"),
    (1, 0.6, r"{}"),
]
RESERVED = (1, 0.5, "proprietary", "reserved", r"all rights reserved")


def signatures() -> list[tuple[int, float, str, str, str]]:
    """All rules: priority, certainty, label, keyword and expression."""
    names = list(NAMES)
    for terms, words in TERMS.items():
        for version in VERSIONS:
            label = f"cc-{terms} {version}".replace(" 0", ".0").replace(" 5", ".5").replace(" ", "-")
            names.append((label, "cc by", rf"cc {terms} {version}"))
            names.append((label, "creative commons", rf"creative commons {words}(?: international| unported)? {version}"))
    names += [("cc-" + terms.replace(" ", "-"), "cc by", rf"cc {terms}(?! (?:sa|nd|nc|[1-4] [05]) )") for terms in TERMS]
    names.append(("creative-commons", "creative commons", r"creative commons"))
    rules = [(priority, sure, label, keyword, form.format(name)) for priority, sure, form in FORMS for label, keyword, name in names]
    rules += [(priority, sure, label, keyword, form.format(name)) for priority, sure, keyword, form in SHORT_FORMS for label, name in SHORT.items()]
    rules += [(3, 0.95, *wording) for wording in WORDINGS]
    for label in dict.fromkeys([*(label for label, _, _ in names), *IDENTIFIERS]):
        name = {"boost-1.0": "bsl 1 0", "mit": "mit(?! 0 )"}.get(label, re.sub("[-.]", " ", label))
        rules.append((4, 0.99, label, "spdx license identifier", TAGGED.format(name)))
    return [*rules, RESERVED]


def _detections(text: Column) -> Column:
    """Detections of all rules in a text of words between single spaces, as character intervals."""
    by_keyword: dict[str, list[Column]] = {}
    for p, s, label, k, e in signatures():
        by_keyword.setdefault(k, []).append(F.struct(F.lit(p).alias("priority"), F.lit(s).alias("sure"), F.lit(label).alias("label"),
                                                     F.lit(f" {e}(?= )").alias("expression")))
    groups = F.array(*[F.struct(F.lit(f" {k}").alias("keyword"), F.array(*rules).alias("rules")) for k, rules in by_keyword.items()])

    def places(rule: Column) -> Column:
        found = F.regexp_extract_all(text, rule["expression"], F.lit(0))
        between = F.split(text, rule["expression"])

        def place(k: Column) -> Column:
            before = F.array_join(F.concat(F.slice(between, F.lit(1), k), F.slice(found, F.lit(1), k - 1)), "")
            return F.struct(F.length(before).alias("start"), (F.length(before) + F.length(F.get(found, k - 1))).alias("end"),
                            rule["priority"].alias("priority"), rule["sure"].alias("sure"), rule["label"].alias("label"))
        return F.when(F.size(found) > 0, F.transform(F.sequence(F.lit(1), F.size(found)), place))

    near = F.flatten(F.transform(F.filter(groups, lambda g: F.contains(text, g["keyword"])), lambda g: g["rules"]))
    return F.flatten(F.filter(F.transform(near, places), lambda x: x.isNotNull()))


def _outermost(found: Column) -> Column:
    """Drop a detection that lies within another of higher priority, or of equal priority and greater length."""
    def covered(d: Column, by: Column) -> Column:
        longer = (by["end"] - by["start"]) > (d["end"] - d["start"])
        return (by["start"] <= d["start"]) & (by["end"] >= d["end"]) & (
            (by["priority"] > d["priority"]) | ((by["priority"] == d["priority"]) & longer))
    return F.filter(found, lambda d: ~F.exists(found, lambda by: covered(d, by)))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license phrases and signatures in every whole text.

    Returns one row per input row: the id, ``n_words``, ``starts`` (per phrase place its label and first
    word, counted from 0), and ``detections`` (the signature rules' intervals that no other covers, with
    label, priority and certainty). Null and empty texts have no words and no detections.
    """
    words = F.trim(F.regexp_replace(F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER), SEPARATORS, " "))
    rows = docs.select(F.col(id_col), words.alias("words"))
    rows = rows.withColumn("n_words", F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1).cast("long"))
    rows = rows.withColumn("padded", F.concat(F.lit(" "), F.col("words"), F.lit(" ")))
    # Only texts with a phrase are taken apart.
    phrased = reduce(Column.__or__, [F.contains("padded", F.lit(f" {phrase} ")) for phrase in PHRASES])
    starts = []
    for phrase, label in PHRASES.items():
        parts = phrase.split(" ")
        at = F.filter(F.transform(F.col("split"), lambda w, k: F.when(w == parts[0], k)), lambda k: k.isNotNull())
        here = F.filter(at, lambda k: F.slice(F.col("split"), k + 1, len(parts)) == F.array(*map(F.lit, parts)))
        starts.append(F.transform(here, lambda k: F.struct(F.lit(label).alias("label"), k.cast("long").alias("word"))))
    rows = rows.withColumn("split", F.when(phrased, F.split("words", " "))).withColumn("found", _detections(F.col("padded")))
    return rows.select(id_col, "n_words", F.concat(*starts).alias("starts"), _outermost(F.col("found")).alias("detections"))
