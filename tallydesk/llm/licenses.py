"""Finds license notices in documents: MinHash retrieves templates for overlapping windows, containment verifies them.

Texts are read as words of letters and digits, so punctuation and line breaks don't
matter, and compared by runs of five words. A template of n runs is looked for in
windows of at least 2 n runs that overlap by half, one of which always holds the
whole notice. A window and a template collide if any of 64 minimum hashes agrees; even
a template that fills an eighth of its window is found with a probability
of 0.9998. Minima of larger windows come from those of smaller ones. Verification counts
which of the template's runs stand together in the document.

Licenses share wording, and versions of one differ in a word. So where templates of several
licenses match the same place, only the one that has most runs in common with it counts.
"""

from __future__ import annotations

import functools
from collections import OrderedDict
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.words import Words, find_words, mix, slices, utf8, window_hashes, word_hashes

#: Short notices by which works state their license, under the license's SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
                    " the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free"
        " Software Foundation, either version {1} of the License, or (at your option) any later version.",
        "under the terms of the GNU {0} version {1} as published by the Free Software Foundation")
_CREATIVE_COMMONS = (
    "This work is licensed under a Creative Commons {0} 4.0 International License.",
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative"
    " Commons {0} 4.0 International Public License (\"Public License\"). To the extent this Public License may be interpreted as a"
    " contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and conditions")
#: Headers of source files and opening passages of licenses, each enough to recognise the license by.
HEADERS = {
    "AGPL-3.0": [text.format("Affero General Public License", 3) for text in _GNU],
    "CC-BY-4.0": [text.format("Attribution") for text in _CREATIVE_COMMONS],
    "CC-BY-NC-4.0": [text.format("Attribution-NonCommercial") for text in _CREATIVE_COMMONS],
    "CC-BY-NC-ND-4.0": [text.format("Attribution-NonCommercial-NoDerivatives") for text in _CREATIVE_COMMONS],
    "CC-BY-NC-SA-4.0": [text.format("Attribution-NonCommercial-ShareAlike") for text in _CREATIVE_COMMONS],
    "CC-BY-ND-4.0": [text.format("Attribution-NoDerivatives") for text in _CREATIVE_COMMONS],
    "CC-BY-SA-4.0": [text.format("Attribution-ShareAlike") for text in _CREATIVE_COMMONS],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this"
                " software to the public domain worldwide."],
    "GPL-2.0": [text.format("General Public License", 2) for text in _GNU],
    "GPL-3.0": [text.format("General Public License", 3) for text in _GNU],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided"
            " that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": [text.format("Lesser General Public License", 2.1) for text in _GNU],
    "LGPL-3.0": [text.format("Lesser General Public License", 3) for text in _GNU],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
            " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
SIZE, MINIMA, BLOCK = 5, 64, 4


@functools.cache
def common_licenses() -> dict[str, list[str]]:
    """Notices, headers and full texts of common licenses, under their SPDX identifiers."""
    texts = {name: [NOTICES[name]] if name in NOTICES else [] for name in sorted({*NOTICES, *HEADERS})}
    for name, headers in HEADERS.items():
        texts[name] += headers
    for file in (resources.files("tallydesk.llm") / "license_texts").iterdir():
        texts.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return texts

_READ = np.arange(256, dtype=np.uint8)
_READ[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _runs(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of all texts, and the text and hash of each run of five words."""
    data, offs = utf8(column)
    words = find_words(_READ[data], offs)
    full = np.maximum(words.counts - SIZE + 1, 0)
    owner = np.repeat(np.arange(len(full)), full)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full) + words.first[owner]
    return words, owner, window_hashes(word_hashes(words, lower=True), SIZE)[at]


class _Templates:
    """Distinct runs of each template, and by window size their minimum hashes."""

    def __init__(self, texts: Mapping[str, str | Sequence[str]]) -> None:
        known = sorted((name, text) for name, of in texts.items() for text in ([of] if isinstance(of, str) else of))
        self.names = [name for name, _ in known]
        _, owner, hashes = _runs(pa.array([text for _, text in known], pa.string()))
        self.sets = [np.unique(hashes[owner == k]) for k in range(len(self.names))]
        self.levels: dict[int, list[int]] = {}
        for k, runs in enumerate(self.sets):
            if len(runs):
                self.levels.setdefault(max(int(np.ceil(np.log2((owner == k).sum() / BLOCK))), 0), []).append(k)
        self.minima = [[mix(runs, 100 + k).min() if len(runs) else None for runs in self.sets] for k in range(MINIMA)]


def _found(templates: _Templates, owner: np.ndarray, hashes: np.ndarray) -> set[tuple[int, int, int, int]]:
    """``(text, template, first run, end)`` of windows that collide with a template; runs are numbered over all texts."""
    counts = np.bincount(owner) if len(owner) else np.zeros(0, int)
    first = np.cumsum(counts) - counts
    place = np.arange(len(owner)) - first[owner]
    heads = np.flatnonzero(place % BLOCK == 0)  # blocks begin anew in each text
    hits: set = set()
    if not len(heads):
        return hits
    text = owner[heads]
    for k in range(MINIMA):
        minima, low, of, nth = np.minimum.reduceat(mix(hashes, 100 + k), heads), heads, text, place[heads] // BLOCK
        for level in range(max(templates.levels, default=-1) + 1):
            size = BLOCK << level
            joined = minima.copy()  # a block with the next one of its text
            same = of[1:] == of[:-1]
            joined[:-1][same] = np.minimum(minima[:-1], minima[1:])[same]
            for template in templates.levels.get(level, ()):
                for at in np.flatnonzero(joined == templates.minima[k][template]).tolist():
                    end = first[of[at]] + counts[of[at]]
                    hits.add((int(of[at]), template, int(low[at]), int(min(low[at] + 2 * size, end))))
            even = nth % 2 == 0
            minima, low, of, nth = joined[even], low[even], of[even], nth[even] // 2
    return hits


def _shortest(places: np.ndarray, hashes: np.ndarray, distinct: int) -> tuple[int, int]:
    """Start and end of the first shortest stretch that holds all distinct hashes."""
    last: OrderedDict[int, int] = OrderedDict()
    best = (int(places[0]), int(places[-1]) + 1)
    for place, value in zip(places.tolist(), hashes.tolist(), strict=True):
        last[value] = place
        last.move_to_end(value)
        if len(last) == distinct and place + 1 - (start := next(iter(last.values()))) < best[1] - best[0]:
            best = (start, place + 1)
    return best


def _scan(texts: dict[str, str | Sequence[str]], percent: int):
    schema = pa.schema([("id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()), ("start", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Templates(texts)
        for batch in batches:
            for part in slices(batch):
                _, owner, hashes = _runs(part.column(1))
                places = []
                for text, template, low, high in _found(templates, owner, hashes):
                    known = templates.sets[template]
                    there = np.flatnonzero(np.isin(hashes[low:high], known))
                    common = len(np.unique(hashes[low:high][there]))
                    if 100 * common >= percent * len(known):
                        start, end = _shortest(low + there, hashes[low + there], common)
                        places.append((-common, end - start, start, template, text, common / len(known)))
                taken: dict[int, list[tuple[int, int, str]]] = {}
                best: dict[tuple[int, str], tuple[float, int]] = {}
                for _, length, start, template, text, share in sorted(places):
                    name, others = templates.names[template], taken.setdefault(text, [])
                    if any(name != other and start < high and low < start + length for low, high, other in others):
                        continue
                    others.append((start, start + length, name))
                    place = (-share, start - int(np.searchsorted(owner, text)))
                    best[text, name] = min(place, best.get((text, name), place))
                keys = list(best)
                yield pa.record_batch([
                    part.column(0).take(pa.array([text for text, _ in keys], pa.int64())),
                    pa.array([name for _, name in keys], pa.string()),
                    pa.array([-best[key][0] for key in keys], pa.float64()), pa.array([best[key][1] for key in keys], pa.int64())],
                    schema=schema)

    return run


def license_notices(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, id_col: str = "doc_id",
                    text_col: str = "text", percent: int = 80) -> DataFrame:
    """``<id_col>, license, containment, start`` for each license whose template a document contains.

    ``containment`` is the share of the template's five-word runs that a window of the document has,
    at least ``percent`` / 100, and ``start`` the word at which the first place
    with the highest share begins. A place counts for one license only, the one with most runs in common. ``templates`` maps names to a text or several, by default :func:`common_licenses`, and is sent to every
    task; those of fewer than five words match nothing. Documents without a notice, with few words or a null text
    give no row. Repeated rows give repeated results, other columns are ignored, and an
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scan(dict(common_licenses() if templates is None else templates), percent), "id bigint, license string, containment double, start bigint"
                            ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in a folder's ``documents`` table."""
    return license_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
