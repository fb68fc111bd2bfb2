"""Rearranged, packed and searched texts against plain versions, on made-up texts."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tidewater.llm import lexical_search
from tidewater.llm.fill_in_middle import SkipList, check_marks, fill_in_middle, line_widths, restored
from tidewater.llm.lexical_search import ranked
from tidewater.llm.packing import balanced, pack

# Nulls, blanks, a repeated row, line breaks of several kinds, written-out special tokens and marks.
ODD = [(900, None), (901, ""), (902, " \t\n\n"), (903, "漢字 ﬁ é\r\n😀▁x"), (903, "漢字 ﬁ é\r\n😀▁x"), (904, "x" * 30_000),
       (905, " " * 1_200_000 + "y"), (906, "a <|endoftext|> b"), (907, "has <S> inside\nand more"), (None, "no id\nhere"), (None, None)]


def frame(spark, rows):
    """Documents with columns whose names operators use themselves."""
    kinds = "doc_id long, text string, form string, id int, score long, question int"
    return spark.createDataFrame([(i, t, "mine", 1, 2, 3) for i, t in rows], kinds).repartition(3)


def prose(seed, n, words=300):
    return " ".join(f"w{int(x)}" for x in np.random.default_rng(seed).zipf(1.3, n) % words)


@pytest.mark.parametrize("n", [0, 1, 2, 5, 6, 700])
def test_skip_list_reaches_every_unit(n):
    widths = np.random.default_rng(n).integers(1, 90, n).tolist()
    lines = SkipList(widths)
    assert [lines.points_before(i) for i in range(n + 1)] == [sum(widths[:i]) for i in range(n + 1)]
    assert len(lines.lanes) > 1 or n <= 4


def test_lines_keep_their_line_feeds():
    for _, text in ODD:
        assert line_widths(text or "") == [len(x) for x in re.findall(r"[^\n]*\n|[^\n]+", text or "")]


def test_rearranged_texts_come_back(spark):
    rows = [(i, "\n".join(prose(i * 50 + j, 4) for j in range(i % 9)) + "\n" * (i % 2)) for i in range(60)] + ODD
    found = fill_in_middle(frame(spark, rows), percent=80).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t or "") for i, t in rows)
    for r in found:
        lines = re.findall(r"[^\n]*\n|[^\n]+", r.text)
        ends = [len("".join(lines[:i])) for i in range(len(lines) + 1)]
        assert r.n == len(lines)
        if r.form == "plain":
            assert r.output == r.text and r.prefix_chars is None
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        assert a in ends and b in ends
        prefix, middle, suffix = "<P>" + r.text[:a], "<M>" + r.text[a:b], "<S>" + r.text[b:]
        assert r.output == {"psm": prefix + suffix + middle, "spm": suffix + prefix + middle}[r.form]
    assert {"psm", "spm", "plain"} == {r.form for r in found if r.doc_id is not None and r.doc_id < 60 and r.text}


@pytest.mark.parametrize("marks", [("", "b", "c"), ("a", "a", "b"), ("aba", "c", "d"), ("ab", "bc", "d"), ("xay", "a", "b")])
def test_marks_that_run_together_are_refused(marks):
    with pytest.raises(ValueError):
        check_marks(marks)


def test_no_document_is_fine(spark):
    empty = frame(spark, [(1, "a")]).where("doc_id > 1")
    assert fill_in_middle(empty).count() == pack(empty, os.environ["TOKENIZER_DIR"]).count() == 0
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert ranked(empty, items).count() == ranked(frame(spark, ODD), items.where("false")).count() == 0


def test_differencing_evens_out_windows():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 257, 900).tolist()
    found = balanced(sizes, 1024)
    assert sorted(piece for pieces in found for piece in pieces) == list(range(900))
    loads = [sum(sizes[piece] for piece in pieces) for pieces in found]
    assert max(loads) <= 1024 and max(loads) - min(loads) <= 8
    assert len(found) <= sum(sizes) // 1024 + 2
    assert [len(x) for x in balanced([600, 600, 600], 1000)] == [1, 1, 1]


@pytest.mark.parametrize("window", [64, 2048])
def test_every_token_is_packed_once(spark, window):
    folder = os.environ["TOKENIZER_DIR"]
    tokens = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokens.encode_special_tokens = True
    rows = [(i, prose(i, 5 + 40 * i)) for i in range(80)] + ODD
    want = Counter((i, tuple(tokens.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in rows)
    found = pack(frame(spark, rows), folder, window).collect()
    sequences = defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    full = 0
    for pieces in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= window
        full += ends[-1]
    assert full == sum(len(ids) * n for (_, ids), n in want.items())
    assert len(sequences) * window <= full * 1.06 + 3 * window
    single = {i for i, n in Counter(i for i, _ in rows).items() if n == 1}
    pieces = defaultdict(list)
    for r in found:
        if r.doc_id in single:
            pieces[r.doc_id].append((r.start, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.doc_tokens))
    got = {(i, tuple(chain.from_iterable(ids for _, ids, _ in sorted(x)))) for i, x in pieces.items()}
    assert got == {x for x in want if x[0] in single}
    assert all(total == sum(len(ids) for _, ids, _ in x) for x in pieces.values() for _, _, total in x)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block, tree", [(1 << 20, 1 << 20), (60, 500)])
def test_search_ranks_like_scoring_everything(spark, monkeypatch, block, tree):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(lexical_search, "TREE_VALUES", tree)
    rows = [(i, prose(i % 330, 3 + i % 70)) for i in range(400)] + ODD
    items = [(f"q{i}", prose(1000 + i, 12)) for i in range(15)] + [("none", None), ("blank", " - "), ("É", "ÉTÉ w1 W1 w2"), ("q1", prose(1001, 12)), (None, "w3 é y")]
    documents = [(2**63 if i is None else i, Counter(terms(t)), len(terms(t))) for i, t in rows]
    filled, total = sum(n > 0 for *_, n in documents), sum(n for *_, n in documents)
    holding = Counter(term for _, counts, _ in documents for term in counts)
    want = Counter()
    for item, text in set(items):
        scores = []
        for i, counts, n in documents:
            m = 75 + 25 * n * filled // total
            scores.append((-sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[x] + 1))) * (10**9 * counts[x] // (1000 * counts[x] + 12 * m))
                                for x in terms(text)), i))
        want.update((item, rank, None if i == 2**63 else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20], 1) if score)
    asked = spark.createDataFrame(items, "item_id string, text string").withColumn("score", F.lit(1))
    assert Counter(map(tuple, ranked(frame(spark, rows), asked).collect())) == want


def test_checksums_are_of_little_endian_integers(spark):
    (row,) = pack(spark.createDataFrame([(1, None)], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).select(F.crc32("ids")).collect()
    assert row[0] == zlib.crc32((1).to_bytes(4, "little"))
