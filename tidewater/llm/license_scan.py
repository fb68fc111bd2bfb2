"""License notices in texts: MinHash bands retrieve, containment verifies.

A notice is looked for in overlapping windows a little longer than itself.
Window and notice are sets of five-word runs; they share a band when the
smallest hash of both is the same under one of BANDS hash functions.  A window
that holds four fifths of a notice has a similarity of 0.3 or more with it, so
that some band agrees with a probability above 0.99998.  Retrieved notices
count if the window truly contains four fifths of their word runs.

Windows without any word run of a notice cannot share a minimum with one and
are not hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import Words, ended, mixed, parts
from tidewater.tables import table
from tidewater.util import ship_package

GRAM = 5
CONTAINED = 0.8
BANDS = 32

#: Common notices by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0-or-later", "either version 3 of the License, or (at your option) any later version"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)

SPANS = "array<struct<license:string,start:int,end:int,contained:double>>"


class Notices:
    """Word runs and MinHash minima of all notices."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in notices]
        self.runs = [np.unique(Words(pa.array([text + "\n"])).grams(GRAM)[0]) for _, text in notices]
        if short := [text for (_, text), runs in zip(notices, self.runs, strict=True) if not len(runs)]:
            raise ValueError(f"a notice needs {GRAM} words or more: {short}")
        self.known = np.unique(np.concatenate(self.runs)) if notices else np.zeros(0, np.uint64)
        self.seeds = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        self.minima = [mixed(runs[None] ^ self.seeds[:, None]).min(axis=1) for runs in self.runs]

    def found(self, grams: np.ndarray, hits: np.ndarray) -> list[tuple[int, float, int, int]]:
        """Notices in one text, given the hashes of its word runs and which of
        them any notice has: number of the notice, share contained, first and
        last run.  Of overlapping finds of one notice the fullest counts."""
        found: list[tuple[int, float, int, int]] = []
        hashed: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for number, runs in enumerate(self.runs):
            size = len(runs)
            stride = max(1, size // 4)
            width = size + 2 * stride if size > 1 else 1
            if width not in hashed:  # windows that begin at multiples of the stride and hold a hit
                back = np.arange(0, width + stride, stride)
                starts = np.unique(np.maximum(hits[:, None] // stride * stride - back, 0))
                cells = np.minimum(starts[:, None] + np.arange(width), len(grams) - 1)
                hashed[width] = cells, np.stack([mixed(grams[cells] ^ seed).min(axis=1) for seed in self.seeds], axis=1)
            cells, minima = hashed[width]
            places = set()
            for window in np.flatnonzero((minima == self.minima[number]).any(axis=1)):
                inside = np.unique(cells[window])
                mine = inside[np.isin(grams[inside], runs)]
                share = len(np.unique(grams[mine])) / size
                if share >= CONTAINED:
                    places.add((-share, int(mine[0]), int(mine[-1])))
            taken = np.zeros(len(grams), dtype=bool)
            for share, low, high in sorted(places):
                if not taken[low : high + 1].any():
                    taken[low : high + 1] = True
                    found.append((number, -share, low, high))
        return found


def scanning(notices: tuple[tuple[str, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)
        for part in parts(batches):
            words = Words(part.column("text"))
            grams, at = words.grams(GRAM)
            hits = np.flatnonzero(np.isin(grams, known.known))
            owner = np.searchsorted(words.first, at[hits], side="right") - 1
            spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for text in np.unique(owner):
                begin, end = np.searchsorted(at, words.first[text : text + 2])
                characters = np.cumsum((words.data[words.texts[text] : words.texts[text + 1]] & 0xC0) != 0x80)
                for number, share, low, high in known.found(grams[begin:end], hits[owner == text] - begin):
                    low, high = words.starts[at[begin + low]], words.ends[at[begin + high] + GRAM - 1]
                    spans[text].append({
                        "license": known.names[number], "start": int(characters[low - words.texts[text]]) - 1,
                        "end": int(characters[high - words.texts[text] - 1]), "contained": share})
                spans[text].sort(key=lambda s: (s["start"], s["end"], s["license"]))
            kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("contained", pa.float64())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return run


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """License notices in every text, one row per input row: doc_id and spans
    (license, start and end in code points, share contained).  ``notices``: (license, text of five words or more).  Null and empty
    texts have none."""
    ship_package()
    rows = docs.select(F.col("doc_id").alias("id"), ended(F.col("text")).alias("text"))
    return rows.mapInArrow(scanning(notices), f"doc_id {dict(docs.dtypes)['doc_id']}, spans {SPANS}")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every text of ``documents``."""
    found = find_licenses(table(spark, folder, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("spans.license")).alias("licenses"), "spans")
