"""Licence statements in texts, found by ordered signature rules.

A text is folded to words. Each rule is a regex over words with one marked keyword; only
where a keyword stands are the rules of that keyword tried, on the words around it. Rules
are ordered by how much they tell: a notice ("licensed under the ...") before a bare name
before a hint ("all rights reserved"). A detection inside the words of another one that
tells at least as much is suppressed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
REACH = 24  # words on each side of a keyword that a rule can see; no rule is longer

# Phrases reported wherever they stand, suppressed or not. "*" marks the keyword.
PHRASES = {
    "under the mit *license": "mit",
    "apache *license version 2": "apache-2",
    "cc by *nc": "cc-by-nc",
}

# Licence names as they are written, folded to words: label -> regex.
NAMES = {
    "mit": r"(?:mit|expat) *licen[cs]e",
    "mit-0": r"mit no attribution *licen[cs]e",
    "x11": r"x11 *licen[cs]e",
    "isc": r"isc *licen[cs]e",
    "zlib": r"zlib(?: libpng)? *licen[cs]e",
    "libpng": r"libpng *licen[cs]e",
    "ncsa": r"university of illinois ncsa open source *licen[cs]e",
    "bsd": r"*bsd(?: style)? licen[cs]e",
    "bsd-0-clause": r"(?:zero|0) clause *bsd(?: licen[cs]e)?",
    "bsd-2-clause": r"(?:(?:simplified|freebsd) *bsd licen[cs]e|(?:2|two) clause *bsd(?: licen[cs]e)?|*bsd (?:2|two) clause(?: licen[cs]e)?)",
    "bsd-3-clause": r"(?:(?:new|revised|modified) *bsd licen[cs]e|(?:3|three) clause *bsd(?: licen[cs]e)?|*bsd (?:3|three) clause(?: licen[cs]e)?)",
    "bsd-4-clause": r"(?:original *bsd licen[cs]e|(?:4|four) clause *bsd(?: licen[cs]e)?)",
    "apache": r"*apache(?: software)? licen[cs]e",
    "apache-1-1": r"*apache(?: software)? licen[cs]e(?: version)? 1 1",
    "apache-2": r"*apache(?: software)?(?: licen[cs]e)?(?: version)? v?2(?: 0)?",
    "gpl": r"(?:gnu )?general *public licen[cs]e",
    "gpl-1": r"(?:gnu )?general *public licen[cs]e(?: as published by the free software foundation)?(?: either)? version 1(?: 0)?",
    "gpl-2": r"(?:gnu )?general *public licen[cs]e(?: as published by the free software foundation)?(?: either)? version 2(?: 0)?",
    "gpl-3": r"(?:gnu )?general *public licen[cs]e(?: as published by the free software foundation)?(?: either)? version 3(?: 0)?",
    "lgpl": r"(?:gnu )?(?:lesser|library) general *public licen[cs]e",
    "lgpl-2": r"(?:gnu )?(?:lesser|library) general *public licen[cs]e version 2(?: 0)?",
    "lgpl-2-1": r"(?:gnu )?lesser general *public licen[cs]e version 2 1",
    "lgpl-3": r"(?:gnu )?lesser general *public licen[cs]e version 3(?: 0)?",
    "agpl": r"(?:gnu )?affero general *public licen[cs]e",
    "agpl-3": r"(?:gnu )?affero general *public licen[cs]e version 3(?: 0)?",
    "gfdl": r"(?:gnu )?free *documentation licen[cs]e",
    "mpl": r"*mozilla public licen[cs]e",
    "mpl-1-1": r"*mozilla public licen[cs]e(?: version| v)? 1 1",
    "mpl-2": r"*mozilla public licen[cs]e(?: version| v)? 2(?: 0)?",
    "epl": r"*eclipse public licen[cs]e",
    "epl-1": r"*eclipse public licen[cs]e(?: version| v)? 1(?: 0)?",
    "epl-2": r"*eclipse public licen[cs]e(?: version| v)? 2(?: 0)?",
    "edl-1": r"*eclipse distribution licen[cs]e",
    "eupl": r"european union *public licen[cs]e",
    "cddl": r"common development and distribution *licen[cs]e",
    "cpl": r"common *public licen[cs]e",
    "osl-3": r"open software *licen[cs]e(?: version)? 3(?: 0)?",
    "afl-3": r"academic free *licen[cs]e(?: version)? 3(?: 0)?",
    "artistic": r"*artistic licen[cs]e",
    "artistic-2": r"*artistic licen[cs]e(?: version)? 2(?: 0)?",
    "boost": r"*boost software licen[cs]e",
    "python": r"python software foundation *licen[cs]e",
    "php": r"php *licen[cs]e",
    "ruby": r"ruby *licen[cs]e",
    "postgresql": r"postgresql *licen[cs]e",
    "openssl": r"openssl *licen[cs]e",
    "curl": r"curl *licen[cs]e",
    "ofl": r"(?:sil )?open font *licen[cs]e",
    "ms-pl": r"microsoft *public licen[cs]e",
    "ms-rl": r"microsoft reciprocal *licen[cs]e",
    "wtfpl": r"do what the fuck you want to *public licen[cs]e",
    "unlicense": r"the *unlicense",
    "beerware": r"*beerware(?: licen[cs]e)?",
    "bsl": r"business source *licen[cs]e",
    "sspl": r"server side *public licen[cs]e",
    "elastic": r"elastic *licen[cs]e",
    "odbl": r"open database *licen[cs]e",
    "odc-by": r"open data commons attribution *licen[cs]e",
    "pddl": r"public domain dedication and *licen[cs]e",
    "llama": r"llama(?: [0-9]+){0,2} community *licen[cs]e",
    "openrail": r"*openrail(?: m)?(?: licen[cs]e)?",
}

# Short forms by which a licence is tagged, in words: label -> regex of the tag.
TAGS = {
    "gpl-2": r"(?:*gpl(?: version)? v?2|*gplv2)(?: 0)?",
    "gpl-3": r"(?:*gpl(?: version)? v?3|*gplv3)(?: 0)?",
    "lgpl-2-1": r"(?:*lgpl(?: version)? v?2|*lgplv2) 1",
    "lgpl-3": r"(?:*lgpl(?: version)? v?3|*lgplv3)(?: 0)?",
    "agpl-3": r"(?:*agpl(?: version)? v?3|*agplv3)(?: 0)?",
    "gpl": r"*gpl",
    "lgpl": r"*lgpl",
    "agpl": r"*agpl",
    "cc0": r"*cc0(?: 1 0)?",
}

# Creative Commons licences are named by their elements, in words or in letters.
ELEMENTS = {
    "cc-by": ("by", "attribution"),
    "cc-by-sa": ("by sa", "attribution share ?alike"),
    "cc-by-nd": ("by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    "cc-by-nc": ("by nc", "attribution non ?commercial"),
    "cc-by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
}

# Sentences of licence texts, and hints that name no licence.
SENTENCES = {
    r"permission is *hereby granted free of charge to any person obtaining a copy": "mit",
    r"permission to use copy modify and or distribute this software for any purpose with or without fee is *hereby granted": "isc",
    r"*redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    r"this software is provided as is without any express or *implied warranty": "zlib",
    r"this is free and unencumbered software *released into the public domain": "unlicense",
    r"you may not use this file except in *compliance with the license": "apache-2",
    r"this program is free software you can *redistribute it and or modify it": "gpl",
}
HINTS = {
    r"all rights *reserved": "all-rights-reserved",
    r"in the public *domain": "public-domain",
    r"released (?:in)?to the public *domain": "public-domain",
    r"*proprietary and confidential": "proprietary",
    r"*unauthori[sz]ed (?:copying|use|reproduction|distribution)": "proprietary",
    r"licensed *under": "unnamed-licence",
    r"subject to the terms of (?:the|this) *licen[cs]e": "unnamed-licence",
}

NOTICE = (
    r"(?:(?:licen[cs]ed|released|distributed|published|provided|made available|available|covered) )"
    r"(?:under|by|according to) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
)
# Levels of what a rule tells: the first wins over the later ones. Level -> confidence.
CONFIDENCE = (1.0, 0.8, 0.3)
_MARK = "\ue000"  # private-use character before the keyword


def _rules() -> list[tuple[str, str, int, bool]]:
    """Every rule as (regex with one "*" before its keyword, label, level, always reported)."""
    named = [(regex, label) for table in (NAMES, TAGS) for label, regex in table.items()]
    for label, (letters, words) in ELEMENTS.items():
        named.append((rf"*cc {letters}(?: [1-4] [05])?", label))
        named.append((rf"*creative commons {words}(?: [1-4] [05])?", label))
    rules = [(phrase, label, 1, True) for phrase, label in PHRASES.items()]
    rules += [(NOTICE + regex, label, 0, False) for regex, label in named]
    rules += [(regex, label, 0, False) for regex, label in SENTENCES.items()]
    rules += [(rf"spdx licen[cs]e identifier {regex}", label, 0, False) for regex, label in named]
    rules += [(regex, label, 1, False) for regex, label in named]
    return rules + [(regex, label, 2, False) for regex, label in HINTS.items()]


def _keywords(regex: str) -> set[str]:
    """The words after each "*" of a rule; a class like [cs] in one gives a word for each letter."""
    found = set()
    for word in re.findall(r"\*([^ ()|]+)", regex):
        letters = re.search(r"\[(\w+)\]", word)
        found |= {word.replace(letters.group(), x) for x in letters.group(1)} if letters else {word}
    return found


def _by_keyword() -> dict[str, list[tuple[str, str, int, bool]]]:
    """Keyword -> its rules, each regex bounded by whole words and marked at the keyword."""
    table: dict[str, list[tuple[str, str, int, bool]]] = {}
    for regex, label, level, always in _rules():
        for word in _keywords(regex):
            table.setdefault(word, []).append((f"(?<![^ ])(?:{regex.replace('*', _MARK)})(?![^ ])", label, level, always))
    return table


_DETECTION = "array<struct<start: int, till: int, level: int, label: string>>"


def _keep_outer(found: Column) -> Column:
    """The detections that lie in no other one of their level or a better one, by place."""
    widest_first = F.array_sort(F.transform(found, lambda d: F.struct(d["start"], (-d["till"]).alias("till"), d["level"], d["label"])))
    start = F.struct(F.array(*[F.lit(-1) for _ in CONFIDENCE]).alias("ends"), F.array().cast(_DETECTION).alias("kept"))

    def add(state: Column, d: Column) -> Column:
        till = -d["till"]
        hidden = F.exists(state["ends"], lambda end: end >= till)
        # An end counts for its own level and all weaker ones.
        ends = F.transform(state["ends"], lambda end, i: F.when(i >= d["level"], F.greatest(end, till)).otherwise(end))
        seen = F.get(state["ends"], d["level"]) >= till
        one = F.array(F.struct(d["start"], till.alias("till"), d["level"], d["label"]))
        return F.struct(ends.alias("ends"), F.when(seen, state["kept"]).otherwise(F.concat(state["kept"], one)).alias("kept"))

    return F.aggregate(widest_first, start, add, lambda state: state["kept"])


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence statements of every row of ``docs``.

    Returns ``key``, n_words, phrases (every place of one of ``PHRASES``) and licenses (the
    detections left after suppression), both arrays of (start, till, level, label) in words
    from 0, ``till`` exclusive; ``CONFIDENCE`` has what a level is worth. A NULL or empty text
    has no words and empty arrays. Rows are independent: repeated rows and keys all stay, and
    other columns of ``docs`` are not carried, so their names cannot clash.
    """
    table = _by_keyword()
    rules = F.create_map(
        *[
            part
            for word, own in table.items()
            for part in (F.lit(word), F.array(*[F.struct(F.lit(r).alias("regex"), F.lit(x).alias("label"), F.lit(n).alias("level"), F.lit(a).alias("always")) for r, x, n, a in own]))
        ]
    )
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    split = docs.select(F.col(key), F.array_remove(F.split(folded, NOT_A_WORD), "").alias("_words"))

    words = F.col("_words")
    keywords = F.array(*[F.lit(word) for word in table])
    places = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda p: p["word"].isin(*table))

    def around(p: Column) -> Column:
        first = F.greatest(p["at"] - REACH, F.lit(0))
        before = F.slice(words, first + 1, p["at"] - first)
        after = F.slice(words, p["at"] + 1, REACH)
        return F.struct(p["at"], p["word"], F.concat(F.array_join(F.concat(before, F.array(F.lit(_MARK))), " "), F.array_join(after, " ")).alias("text"))

    def detect(p: Column) -> Column:
        def one(rule: Column) -> Column:
            hit = F.regexp_substr(p["text"], rule["regex"])
            return F.struct(hit.alias("hit"), rule["label"], rule["level"], rule["always"])

        def spaces(value: Column) -> Column:
            return F.length(value) - F.length(F.replace(value, F.lit(" "), F.lit("")))

        def place(d: Column) -> Column:
            start = p["at"] - spaces(F.substring_index(d["hit"], _MARK, 1))
            return F.struct(start.alias("start"), (start + spaces(d["hit"]) + 1).alias("till"), d["level"], d["label"], d["always"])

        return F.transform(F.filter(F.transform(F.element_at(rules, p["word"]), one), lambda d: d["hit"].isNotNull()), place)

    # Most texts have no keyword: they end here, before any rule is tried.
    found = F.when(F.arrays_overlap(words, keywords), F.flatten(F.transform(F.transform(places, around), detect)))
    plain = lambda rows: F.transform(rows, lambda d: F.struct(d["start"], d["till"], d["level"], d["label"]))
    none = F.array().cast(_DETECTION)
    return split.select(key, F.size("_words").cast("bigint").alias("n_words"), found.alias("_found")).select(
        key,
        "n_words",
        F.coalesce(plain(F.filter("_found", lambda d: d["always"])), none).alias("phrases"),
        F.coalesce(_keep_outer(plain(F.col("_found"))), none).alias("licenses"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and labels of every document, with the best confidence among them."""
    found = scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
    labels = lambda rows: F.array_sort(F.array_distinct(F.transform(rows, lambda d: d["label"])))
    starts = F.transform("phrases", lambda d: d["start"])
    level = F.array_min(F.transform(F.concat("phrases", "licenses"), lambda d: d["level"]))
    score = F.coalesce(F.get(F.array(*[F.lit(x) for x in CONFIDENCE]), level), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        F.array_join(labels(F.col("phrases")), ",").alias("base_labels"),
        F.array_join(labels(F.concat("phrases", "licenses")), ",").alias("labels"),
        score.alias("score"),
    )
