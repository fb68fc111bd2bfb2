"""Fill-in-the-middle: texts reordered so that a model learns to insert.

A text is cut between two of its lines into prefix, middle and suffix, which
are then written as prefix, suffix, middle (PSM) or suffix, prefix, middle (SPM)
with a mark before each.  :func:`restored` gives the exact text back.

The cuts are drawn as line numbers.  An indexable skip list leads from a line
number to its place in the text: the links of every lane carry how many lines
and how many code points they skip, so a descent adds up both and stops exactly
at the line asked for.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import mixed, parts
from tidewater.tables import table
from tidewater.util import ship_package

#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Links of a lane that one link of the lane above skips, on average.
SKIP = 4

PSM, SPM, PLAIN = "psm", "spm", "plain"
OUTPUT = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class SkipList:
    """Units of text (here lines) by number.

    Lane 0 has a link for every unit.  A node also stands in the lane above
    with a chance of 1 in ``SKIP``, drawn from its number, so equal texts get
    equal lists.  A lane holds, for each of its nodes, the units and the code
    points up to the next one, and the node's place in the lane below.
    """

    def __init__(self, widths: list[int]):
        points = np.array(widths, dtype=np.int64)
        units = np.ones(len(points), dtype=np.int64)
        below = np.arange(len(points) + 1)
        numbers = np.arange(len(points), dtype=np.uint64)
        self.lanes = [(units.tolist(), points.tolist(), below.tolist())]
        while len(units) > SKIP:
            up = mixed(numbers + np.uint64(len(self.lanes) << 40)) % np.uint64(SKIP) == 0
            up[0] = True
            below = np.flatnonzero(up)
            units, points, numbers = np.add.reduceat(units, below), np.add.reduceat(points, below), numbers[below]
            self.lanes.append((units.tolist(), points.tolist(), [*below.tolist(), len(up)]))

    def points_before(self, unit: int) -> int:
        """The code points before the given unit (or all, for one past the last)."""
        node = passed = points = 0
        for units, widths, below in reversed(self.lanes):
            while node < len(units) and passed + units[node] <= unit:
                passed += units[node]
                points += widths[node]
                node += 1
            node = below[node]
        return points


def line_widths(text: str) -> list[int]:
    """Code points of every line, its line feed included."""
    widths = [len(line) + 1 for line in text.split("\n")]
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


def check_marks(marks: tuple[str, str, str]) -> None:
    """Marks have to be found again where they were written: none may begin
    inside another one or inside itself."""
    for i, a in enumerate(marks):
        for j, b in enumerate(marks):
            if not a or any(b.startswith(a[at:]) or a[at:].startswith(b) for at in range(i == j, len(a))):
                raise ValueError(f"marks can't be told apart: {marks}")


def rearranging(marks: tuple[str, str, str]) -> Callable:
    before_prefix, before_suffix, before_middle = marks

    def rearranged(text: str, first: int, second: int, form: str) -> tuple:
        widths = line_widths(text)
        n = len(widths)
        if form == PLAIN or not text or any(mark in text for mark in marks):
            return n, PLAIN, None, None, text
        lines = SkipList(widths)
        a, b = sorted((first % (n + 1), second % (n + 1)))
        a, b = lines.points_before(a), lines.points_before(b)
        prefix, suffix = before_prefix + text[:a], before_suffix + text[b:]
        return n, form, a, b - a, (prefix + suffix if form == PSM else suffix + prefix) + before_middle + text[a:b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            columns = [part.column(c).to_pylist() for c in ("text", "first", "second", "form")]
            found = list(zip(*map(rearranged, *columns), strict=True))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(values, kind) for values, kind in zip(found, kinds, strict=True))],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def draws(key: Column, seed: int) -> list[Column]:
    """Four integers below 2**32 drawn from the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, percent: int = 100, spm_percent: int = 50, seed: int = 7,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange ``percent`` of the texts, ``spm_percent`` of these as SPM.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Cuts and
    form depend on doc_id and seed only (a null doc_id counts as an empty one),
    so rows that repeat both doc_id and text are rearranged alike.  Null counts
    as empty.  Empty texts and texts that hold a mark stay plain.

    Returns one row per input row: doc_id, n (lines), form (psm, spm or plain),
    prefix_chars and middle_chars (code points, null if plain) and output.
    """
    check_marks(marks)
    ship_package()
    first, second, chosen, order = draws(F.col("doc_id"), seed)
    form = F.when(chosen % 100 >= percent, PLAIN).when(order % 100 < spm_percent, SPM).otherwise(PSM)
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                       first.alias("first"), second.alias("second"), form.alias("form"))
    return rows.mapInArrow(rearranging(marks), f"doc_id {dict(docs.dtypes)['doc_id']}, {OUTPUT}")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was rearranged to ``output``."""
    pieces = F.split(output, "|".join(re.escape(mark) for mark in marks))
    text = output
    for name, places in {PSM: (1, 3, 2), SPM: (2, 3, 1)}.items():
        text = F.when(form == name, F.concat(*(F.get(pieces, F.lit(i)) for i in places))).otherwise(text)
    return text


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """All texts of ``documents`` rearranged, with digests of the outputs and of
    the texts restored from them."""
    found = fill_in_middle(table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
