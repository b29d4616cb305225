"""Licence scans against plain word matching, on texts made up for the test."""

import random
import re

from pyspark.sql import functions as F

from souk.llm.license_scans import PHRASES, scan_licenses


def words_of(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def places(words):
    found = []
    for phrase, label in PHRASES.items():
        want = phrase.replace("*", "").split()
        found += [(i, i + len(want), label) for i in range(len(words) - len(want) + 1) if words[i : i + len(want)] == want]
    return sorted(found)


def test_phrases_are_found_wherever_their_words_stand(spark):
    rng = random.Random(5)
    parts = ["under the MIT license", "Apache License, Version 2.0", "CC BY-NC", "mit", "license", "é", "under", "the", "by", "cc", "\n", "2"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(0, 40))) for _ in range(300)]
    texts += [None, "", "under the mit license " * 400, "x " * 20_000 + "cc by nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit(-1))
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = words_of(texts[r.doc_id])
        assert r.n_words == len(words)
        assert sorted((d.start, d.till, d.label) for d in r.phrases) == places(words)


def labels(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[d.label for d in r.licenses] for r in scan_licenses(docs).orderBy("doc_id").collect()]


def test_the_wider_and_more_telling_detection_wins(spark):
    assert labels(
        spark,
        "Licensed under the GNU General Public License, version 3.",
        "the gnu general public licence and the Mozilla Public License 2.0",
        "SPDX-License-Identifier: BSD-3-Clause",
        "GPLv2 or Creative Commons Attribution Share-Alike 4.0",
        "All rights reserved. All rights reserved.",
        "mit dem Bus, apache und creative Leute",
    ) == [["gpl-3"], ["gpl", "mpl-2"], ["bsd-3-clause"], ["gpl-2", "cc-by-sa"], ["all-rights-reserved"] * 2, []]


def test_odd_rows_stay_rows(spark):
    docs = spark.createDataFrame([(None, "gpl"), (None, "gpl"), (1, None), (1, None)], "doc_id long, text string")
    rows = scan_licenses(docs).collect()
    assert sorted((r.doc_id or 0, len(r.licenses)) for r in rows) == [(0, 1), (0, 1), (1, 0), (1, 0)]
    assert scan_licenses(docs.limit(0)).count() == 0
