"""Property tests: random inputs, each batch checked in one Spark job."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

header_name = st.text(alphabet="aAbB _-$()#1é", min_size=0, max_size=6)


amounts = st.decimals(min_value=Decimal("-999999999.99"), max_value=Decimal("999999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


def _accounting(d: Decimal, style: int) -> str:
    body = f"{abs(d):,.2f}"
    if style == 0:
        return f"(${body})" if d < 0 else f"${body}"
    if style == 1:
        return f"-${body}" if d < 0 else body
    return f"({body})" if d < 0 else f" {body} "


def _dialect_rule(text: str):
    """The dialect rule in plain Python, for comparison."""
    import re

    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines[:5]]
    best, best_n = ",", 0
    for d in [",", "\t", ";", "|"]:
        counts = [re.sub(r'"[^"]*"', "", ln).count(d) for ln in lines]
        if counts and counts[0] > 0 and len(set(counts)) == 1 and counts[0] > best_n:
            best, best_n = d, counts[0]
    fields = [f for ln in lines for f in ln.split(best)]
    single = any(len(f) >= 2 and f[0] == "'" and f[-1] == "'" for f in fields)
    double = any(len(f) >= 2 and f[0] == '"' and f[-1] == '"' for f in fields)
    return best, ("'" if single and not double else '"')


text_files = st.lists(st.text(alphabet="ab,;|\t'\"\r\n x", max_size=60), min_size=1, max_size=25)


@SETTINGS
@given(text_files)
def test_dialect_detection_matches_rule(spark, texts):
    import datetime as dt

    from tidewater.sources import raw as R

    rows = [(f"f{i}.csv", dt.datetime(2024, 1, 1), bytearray(t.encode("utf-8"))) for i, t in enumerate(texts)]
    files = spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, content binary")
    got = {r.file_path: (r.delimiter, r.quote) for r in R.detect_dialects(files).collect()}
    assert got == {f"f{i}.csv": _dialect_rule(t) for i, t in enumerate(texts)}


def _encoding_rule(b: bytes, sample: int):
    s = b[:sample]
    if s.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig"
    if s.startswith(b"\xff\xfe") or s.startswith(b"\xfe\xff"):
        return "utf-16"
    if not s:
        return "utf-8"
    for k in range(0, 4 if len(b) > sample else 1):
        try:
            s[:len(s) - k].decode("utf-8")
            return "utf-8"
        except UnicodeDecodeError:
            pass
    return "iso-8859-1"


@SETTINGS
@given(st.lists(st.one_of(st.binary(max_size=24), st.text(max_size=12).map(lambda t: t.encode("utf-8"))),
                min_size=1, max_size=40))
def test_encoding_detection_matches_rule(spark, blobs):
    import datetime as dt

    from tidewater.sources import raw as R

    rows = [(f"f{i}.csv", dt.datetime(2024, 1, 1), bytearray(b)) for i, b in enumerate(blobs)]
    files = spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, content binary")
    got = {r.file_path: r.encoding for r in R.detect_encodings(files, sample_bytes=10).collect()}
    assert got == {f"f{i}.csv": _encoding_rule(b, 10) for i, b in enumerate(blobs)}
