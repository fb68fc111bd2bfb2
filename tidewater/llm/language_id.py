"""Language identification with error-correcting output codes.

Every language has a codeword; for each of its bits a binary classifier over
character n-grams tells the languages with a one from those with a zero.  A
text's classifier margins are compared with all codewords under a loss that
counts each bit by how well its classifier separates, and the nearest codeword
wins.  A second codeword nearly as close marks the text as ambiguous.

The classifiers are fitted from n-gram counts of all labelled texts, gathered
in one Spark aggregation; the model is a table of FEATURES x bits whatever the
size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import buffer, byte_set, ended, lowered, parts
from tidewater.tables import table
from tidewater.util import ship_package

#: Slots that byte trigrams are hashed to; slot 0 counts for nothing.
FEATURES = 1 << 15
#: Classifiers at most, unless telling the languages apart takes more.
MAX_BITS = 15
#: How sharply margins (nats per trigram) turn into a score.
SHARPNESS = 12.0
#: Texts whose two nearest codewords have scores closer than this are ambiguous.
CLOSE = 0.2
UNKNOWN = "und"

LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # FEATURES x bits: log-odds of a trigram
    trust: np.ndarray  # weight of each bit in the loss


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of the trigram at each byte, where each text begins, and which
    bytes are letters.  Everything but letters counts as a blank; trigrams
    that reach into the next text, or hold two blanks in a row, get slot 0."""
    raw, begins = buffer(column)
    data = lowered()[raw]
    letter = LETTERS[data]
    data = np.where(letter, data, np.uint8(32)).astype(np.uint32)
    slots = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
        blank = (data[:-2] == 32) & (data[1:-1] == 32) | (data[1:-1] == 32) & (data[2:] == 32)
        slots[:-2] = np.where(blank, 0, code % np.uint32(FEATURES - 1) + 1)
    slots[begins[1:] - 1] = 0
    slots[np.maximum(begins[1:] - 2, 0)] = 0
    return slots, begins, letter


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of a task's texts by language."""
    sums: dict[str, np.ndarray] = {}
    for part in parts(batches):
        slots, begins, _ = trigrams(part.column("text"))
        labels = part.column("lang").to_pylist()
        order = {lang: i for i, lang in enumerate(sorted(set(labels)))}
        row = np.repeat([order[x] for x in labels], np.diff(begins))
        seen = np.bincount(row * FEATURES + slots, minlength=len(order) * FEATURES).reshape(-1, FEATURES)
        for lang, i in order.items():
            sums[lang] = sums.get(lang, 0) + seen[i]
    for lang, n in sums.items():
        n[0] = 0
        at = np.flatnonzero(n)
        at = at if len(at) else np.zeros(1, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at)), pa.array(at.astype(np.int32)), pa.array(n[at].astype(np.int64))],
            names=["lang", "slot", "n"])


def codewords(languages: int) -> np.ndarray:
    """Distinct codewords (rows of -1 and 1) for the languages: bits drawn
    with a fixed seed, each splitting the languages in another way, chosen to
    keep the closest two codewords apart."""
    if languages < 2:
        return np.ones((languages, 1))
    rng = np.random.default_rng(7)
    splits = {tuple(x * x[0]) for x in rng.choice([-1, 1], size=(4096, languages))} - {(1,) * languages}
    left, codes = sorted(splits), np.zeros((languages, 0))
    pairs = np.triu_indices(languages, 1)
    apart = np.zeros(len(pairs[0]))
    while left and (codes.shape[1] < MAX_BITS or apart.min() < 2):
        some = [left[i] for i in rng.permutation(len(left))[:64]]
        tell = [np.array(x)[pairs[0]] != np.array(x)[pairs[1]] for x in some]
        best = max(range(len(some)), key=lambda i: ((apart + tell[i]).min(), tell[i][apart == apart.min()].sum(), tell[i].sum()))
        codes, apart = np.column_stack([codes, some[best]]), apart + tell[best]
        left.remove(some[best])
    return codes


def fit(labelled: DataFrame) -> Model:
    """Fit on all rows of ``labelled`` (text, lang) with a language."""
    ship_package()
    rows = labelled.where("lang is not null").select(ended(F.col("text")).alias("text"), "lang")
    counts = (rows.mapInArrow(counted, "lang string, slot int, n bigint")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    seen = np.zeros((len(languages), FEATURES))
    seen[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int), counts["slot"]] = counts["n"]
    share = (seen + 0.5) / (seen.sum(axis=1, keepdims=True) + 0.5 * FEATURES)
    codes = codewords(len(languages))
    weights, trust = np.zeros((FEATURES, codes.shape[1])), np.ones(codes.shape[1])
    for bit in range(codes.shape[1]) if len(languages) > 1 else []:
        one, zero = share[codes[:, bit] > 0].mean(axis=0), share[codes[:, bit] < 0].mean(axis=0)
        weights[:, bit] = np.log(one / zero)
        trust[bit] = ((one - zero) * weights[:, bit]).sum()
    weights[0] = 0
    return Model(languages, codes, weights.astype(np.float32), trust / trust.sum())


def decoded(model: Model, margins: np.ndarray) -> np.ndarray:
    """Scores (summing to 1) of the languages for each row of margins."""
    loss = np.logaddexp(0, -SHARPNESS * margins[:, None, :] * model.codes[None]) @ model.trust
    near = np.exp(-len(model.trust) * (loss - loss.min(axis=1, keepdims=True)))
    return near / near.sum(axis=1, keepdims=True)


def predicting(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            column = part.column("text")
            slots, begins, letter = trigrams(column)
            used = np.maximum(np.add.reduceat(slots > 0, begins[:-1], dtype=np.int64), 1)
            margins = np.column_stack([np.add.reduceat(model.weights[:, bit][slots], begins[:-1], dtype=np.float64)
                                       for bit in range(model.weights.shape[1])]) / used[:, None]
            written = np.add.reduceat(letter, begins[:-1], dtype=np.int64) > 0
            plain = np.add.reduceat(letter & (buffer(column)[0] < 128), begins[:-1], dtype=np.int64) > 0
            for i in np.flatnonzero(written & ~plain):
                written[i] = any(c.isalpha() for c in column[int(i)].as_py())
            if model.languages:
                scores = decoded(model, margins)
                order = np.argsort(-scores, axis=1, kind="stable")
                best = np.take_along_axis(scores, order[:, :2], axis=1)
                names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(order[:, 0], written, strict=True)]
                top = np.where(written, best[:, 0], 0.0)
                close = written & (best[:, 0] - (best[:, 1] if best.shape[1] > 1 else 0) < CLOSE)
            else:
                names, top, close = [UNKNOWN] * len(column), np.zeros(len(column)), np.zeros(len(column), bool)
            kept = [part.column(c) for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(names, pa.string()), pa.array(top), pa.array(close)],
                names=[*(c for c in part.schema.names if c != "text"), "lang_pred", "score", "ambiguous"])

    return run


def identify(texts: DataFrame, model: Model) -> DataFrame:
    """Predict the language of every row from its column ``text`` alone.

    The other columns come back with lang_pred, score (0 to 1) and ambiguous;
    columns of these names are replaced.
    Texts that are null or without a letter get ``und`` and score 0, as does
    everything if the model knows no language.
    """
    ship_package()
    others = [c for c in texts.columns if c not in ("text", "lang_pred", "score", "ambiguous")]
    schema = texts.select(*(F.col(f"`{c}`") for c in others)).schema
    schema = schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return texts.select(*(F.col(f"`{c}`") for c in others), ended(F.col("text")).alias("text")).mapInArrow(
        predicting(model), schema)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``, learned from four fifths."""
    docs = table(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 5, 0)
    model = fit(docs.where(~out))
    return identify(docs.select("doc_id", out.alias("held_out"), "text"), model)
