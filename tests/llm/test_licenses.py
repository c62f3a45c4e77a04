"""License notices against a comparison with every template at every place."""

from __future__ import annotations

import re

from tallydesk.llm.licenses import NOTICES, common_licenses, document_licenses, license_notices


def runs(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())
    return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]


def expected(text: str | None, templates: dict) -> set[str]:
    places, there = [], runs(text)
    for name, template in ((name, text) for name, of in templates.items() for text in of):
        known = set(runs(template))
        if not known or len(known & set(there)) < 0.8 * len(known):
            continue
        for low in range(len(there)):
            window = there[low : low + 2 * len(known)]
            common = len(known & set(window))
            if common >= 0.8 * len(known):
                length = next(n for n in range(1, len(window) + 1) if len(known & set(window[:n])) == common)
                places.append((-common, length, low, name))
    taken: list[tuple] = []
    for _, length, low, name in sorted(places):
        if all(name == other or low >= end or start >= low + length for start, end, other in taken):
            taken.append((low, low + length, name))
    return {name for *_, name in taken}


def test_equals_comparison_everywhere(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
        got = {(r.doc_id, r.license) for r in document_licenses(spark, folder).collect()}
        assert got == {(d, name) for d, t in texts.items() for name in expected(t, common_licenses())} and len(got) > 10


def test_odd_rows(spark):
    long = " ".join(f"t{k}" for k in range(70))
    templates = {"long": long, "short": "too short", "none": "", "MIT": NOTICES["MIT"]}
    texts = {1: None, 2: "", 3: f"a b {long} c", 4: long.replace("t35 ", "x ").upper().replace(" ", ",\n"), 5: "x " * 100_000 + long,
             6: " ".join(long.split()[:40]), 7: "released UNDER the\nMIT license", 8: "released under the", 9: "y " * 333 + long + " z" * 50}
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, license string")
    rows = license_notices(docs, templates).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(3, "long"), (4, "long"), (5, "long"), (7, "MIT"), (9, "long")}
    assert {r.doc_id: r.start for r in rows}[5] == 100_000 and {r.doc_id: r.start for r in rows}[3] == 2
    assert license_notices(docs.limit(0)).count() == 0


def test_versions_are_told_apart(spark):
    two, three = NOTICES["GPL-2.0"], NOTICES["GPL-3.0"]
    docs = spark.createDataFrame([(2, f"a b {two} c d"), (3, f"a b {three} c d"), (5, f"{two} {three}")], "doc_id long, text string")
    found = {(r.doc_id, r.license, r.containment) for r in license_notices(docs).collect()}
    assert found == {(2, "GPL-2.0", 1.0), (3, "GPL-3.0", 1.0), (5, "GPL-2.0", 1.0), (5, "GPL-3.0", 1.0)}


def test_texts_and_headers(spark):
    """Each text of each license gives that license alone, also among other words and with a changed one."""
    texts = [(name, text) for name, of in common_licenses().items() for text in of]
    rows = [(k, f"some words before {text} some words after") for k, (_, text) in enumerate(texts)]
    rows += [(1000, "Foo is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as"
                    " published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.")]
    found = {(r.doc_id, r.license) for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(k, name) for k, (name, _) in enumerate(texts)} | {(1000, "LGPL-2.1")}
