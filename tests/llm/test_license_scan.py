"""Licence notices against every block of every text compared with each."""

from __future__ import annotations

import re

from seismark.llm import license_scan as scan

#: Made-up texts around the notices.
TEXTS = [
    "Released under the MIT License. mit  LICENSE mit license",
    "x " * 30 + "This work is licensed under the GNU General Public License, version 3." + " y" * 30,
    "licensed under cc-by-nc 4.0 cc by cc by",
    "Licensed under the Apache Licence, Version 2.0",
    scan.NOTICES[9].text.replace("charge", "cost").upper(),
    scan.NOTICES[9].text.replace("free of charge", "").replace("copy", "").replace("obtaining", ""),
    "license " * 3000 + "MIT license",
    "MIT_License émit license mit licenseé",
    "mit", "", None,
]


def blocks(text, threshold=0.9):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for number, notice in enumerate(scan.NOTICES):
        told = [w.decode() for w in notice.words]
        size = min(len(told), len(words))
        for start in range(len(words) - size + 1 if size else 0):
            block = words[start : start + size]
            share = len(set(block) & set(told)) / len(set(told))
            if block == told if notice.exact else share >= threshold - 1e-9:
                found.append((number, start, share))
    return len(words), found


def test_every_block(spark, docs, no_docs):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in scan.scan(rows).join(rows, "doc_id").collect():
        assert (row["n_words"], sorted(map(tuple, row["blocks"]))) == blocks(row["text"]), row["doc_id"]
    assert sum(len(r["blocks"]) for r in scan.scan(docs).collect()) == 0
    assert scan.scan(no_docs).count() == 0
