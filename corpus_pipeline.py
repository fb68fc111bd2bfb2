"""From raw documents to token ids: the stages of a training corpus.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` over a table of
documents (doc_id, text and any other columns), and works on all that the stage
before it kept.  ``folder`` holds the other tables that a stage needs.  All but
the last stage return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import contamination
from tidewater.llm.language_id import UNKNOWN, fit, identify
from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.piece_sampling import encode, vocabulary
from tidewater.tables import new_workspace, table

#: Languages predicted with less certainty than this are rejected.
MIN_SCORE = 0.5


def packed(docs: DataFrame, *beside: str) -> DataFrame:
    """The named columns, and all columns but ``text`` as one struct ``row``,
    so that no name can clash with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(*beside, F.struct(*others).alias("row"))


def unpacked(found: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` from ``row`` and ``text``; a column n_chars
    follows the text."""
    values = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(like.dtypes).get("n_chars", "bigint"))}
    return found.select(*(values.get(c, F.col("row")[c]).alias(c) for c in like.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts in one of the labelled languages.  Texts without a letter and
    those that no language fits go; a missing label is filled in."""
    model = fit(docs.select("text", "lang"))
    rows = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    found = identify(rows, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE))
    lang = F.coalesce(F.col("row")["lang"], F.col("lang_pred"))
    return found.select(*((lang if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep long lines only in the first document that has them.  No document
    goes, though its text may end up empty."""
    return unpacked(drop_repeated_lines(packed(docs, "doc_id", "text")), docs)


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose doc_id and text (by ``text_hash``) aren't in ``gone``."""
    name = "_" * (1 + max(map(len, docs.columns)))
    keys = gone.select(F.struct("doc_id", "text_hash").alias(name)).distinct()
    same = (F.col("doc_id") == F.col(name)["doc_id"]) & (F.xxhash64("text") == F.col(name)["text_hash"])
    return docs.join(keys, same, "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without(docs, near_duplicates(docs).where(~F.col("kept")))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that share no window of words with a benchmark item."""
    return without(docs, contamination(docs, table(spark, folder, "benchmark")).where("contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids: two sampled segmentations of every text."""
    return encode(docs, vocabulary())


STAGES = [
    ("language ID", known_language),
    ("line dedup", unrepeated_lines),
    ("near dedup", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``.  Each result but the last
    is written to the shared checkpoint folder and read again."""
    docs = table(spark, folder, "documents")
    place = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return STAGES[-1][1](spark, docs, folder)
