"""Encoding texts with a SentencePiece vocabulary, and back.

Each text gets up to k distinct segmentations, sampled without replacement (see
:mod:`tidewater.llm.segmentations`) and seeded by its doc_id alone, so a text is
encoded alike wherever and whenever it is processed.  Every segmentation decodes
to exactly the original text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.segmentations import BLANK, LINE, Lattices, Pieces, top_k
from tidewater.llm.textarrays import PART_BYTES, buffer, ended, parts, span_hashes
from tidewater.tables import table
from tidewater.util import ship_package

MARK = "▁"
SAMPLES = "array<struct<ids:array<int>,log_prob:double,inclusion:double>>"


def vocabulary(path: str | None = None) -> Pieces:
    """Read a SentencePiece model (by default the one in TOKENIZER_DIR).  Only
    the driver needs the file."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts, usable, byte_ids = [], [], np.zeros(256, dtype=np.int64)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte = int(piece[3:5], 16)
            byte_ids[byte] = i
            texts.append(bytes([byte]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(MARK, " ").encode())
            if len(piece) == 1 or piece.strip(MARK):
                usable.append(i)
    usable.sort(key=lambda i: -model.get_score(i))
    return Pieces.of(texts, usable, byte_ids)


def encoding(pieces: Pieces, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, PART_BYTES // 4):
            data, begins = buffer(part.column("text"))
            # A word begins at each blank and after each line feed; the line
            # feed that ends a text is no part of it.
            start = (data == BLANK) | (data == LINE)
            start[1:] |= data[:-1] == LINE
            start[begins[:-1]] = True
            last = np.zeros(len(data), dtype=bool)
            last[begins[1:] - 1] = True
            starts = np.flatnonzero(start)
            ends = np.append(starts[1:], len(data))
            real = ~last[starts]
            starts, ends = starts[real], ends[real]
            first = np.searchsorted(starts, begins)
            _, sample, words = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            seeds = part.column("seed").to_numpy().view(np.uint64)
            lattices = Lattices(pieces, data, starts[sample], ends[sample]) if len(starts) else None
            found = top_k(lattices, words, first, seeds, k) if lattices else [([], 0.0)] * part.num_rows
            paths = [(path, bound) for several, bound in found for path in several]
            ids = lattices.ids[np.concatenate([path.edges for path, _ in paths])] if paths else np.zeros(0, np.int64)
            sizes = np.cumsum([0, *(len(path.edges) for path, _ in paths)]).astype(np.int32)
            chances = np.array([path.chance for path, _ in paths])
            # How likely a segmentation passes the value of the first one left out.
            passed = -np.expm1(-np.exp(np.minimum(chances - np.array([bound for _, bound in paths]), 50.0)))
            samples = pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(sizes, pa.array(ids.astype(np.int32))), pa.array(chances, pa.float64()), pa.array(passed, pa.float64())],
                names=["ids", "log_prob", "inclusion"])
            several = np.cumsum([0, *(len(x) for x, _ in found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(several, samples)], names=["doc_id", "samples"])

    return run


def encode(docs: DataFrame, pieces: Pieces, k: int = 2) -> DataFrame:
    """Up to ``k`` distinct segmentations of every text, one row per input row.

    Returns doc_id and samples: piece ids, log probability among all
    segmentations of the text, and how likely a draw like this includes it.
    Null and empty texts have no samples, and short texts may have fewer than k
    segmentations.  Rows of one doc_id draw with the same seed.
    """
    ship_package()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id").alias("seed"),
                       ended(F.when(text != "", F.concat(F.lit(" "), text))).alias("text"))
    return rows.mapInArrow(encoding(pieces, k), f"doc_id {dict(docs.dtypes)['doc_id']}, samples {SAMPLES}")


def decode(rows: DataFrame, pieces: Pieces) -> DataFrame:
    """The texts of the column ``ids`` as ``text``, in place of a column of that
    name; the other columns come back as they are.  Null ids give null."""
    ship_package()
    texts = pieces.texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if ids is None else b"".join(texts[i] for i in ids).removeprefix(b" ").decode("utf-8", "replace")
                     for ids in batch.column("ids").to_pylist()]
            others = [c for c in batch.schema.names if c != "ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.string())], names=[*others, "text"])

    others = rows.drop("ids", "text").schema
    return rows.select(*(F.col(f"`{c}`") for c in others.names), "ids").mapInArrow(run, others.add("text", "string"))


def segmentation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct segmentations of every text of ``documents``."""
    return encode(table(spark, folder, "documents"), vocabulary())
