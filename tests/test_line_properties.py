"""The raw-line parser against a brute-force classification with Python's json module.

Lines are generated: envelopes with payload fields of every JSON type, extra
fields, reordering, spacing, truncation and junk.  All values are made up.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewlog.sources.lines import classify_log_lines

scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**62), 2**62),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="AB cé  1", max_size=6),
)
value = st.one_of(scalar, st.lists(scalar, max_size=2), st.dictionaries(st.sampled_from(["x", "fw"]), scalar, max_size=2))
MISSING = object()
field = st.one_of(st.just(MISSING), value)


@st.composite
def line(draw):
    kind = draw(st.sampled_from(["envelope", "envelope", "envelope", "junk", "truncated", "scalar"]))
    if kind == "junk":
        return draw(st.sampled_from(["", "#EOF 3", "{", "not json", "[1,2]"]))
    if kind == "scalar":
        return json.dumps(draw(scalar))
    source = {}
    for name in ("Contract", "Mac", "TotalDuration", "AppName", "Region"):
        v = draw(field)
        if v is not MISSING:
            source[name] = v
    doc = {"_index": "history", "_id": draw(field)}
    if doc["_id"] is MISSING:
        del doc["_id"]
    src = draw(st.sampled_from(["object", "object", "null", "absent", "string"]))
    if src == "object":
        doc["_source"] = source
    elif src == "null":
        doc["_source"] = None
    elif src == "string":
        doc["_source"] = "payload"
    text = json.dumps(doc, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])), ensure_ascii=draw(st.booleans()))
    if kind == "truncated":
        text = text[: max(1, len(text) // 2)]
    return text


WHITE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def brute_force(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return ("not_json", None, None)
    if not isinstance(doc, dict):
        return ("not_json", None, None)
    src = doc.get("_source")
    if not isinstance(src, dict):
        return ("no_source", None, None)
    contract = src.get("Contract")
    contract = contract if isinstance(contract, str) else None
    duration = src.get("TotalDuration")
    parsed_duration = duration if is_int(duration) else None
    if contract is None or contract.strip(WHITE) == "":
        return ("no_contract", contract, parsed_duration)
    if duration is not None and not is_int(duration):
        return ("bad_duration", contract, None)
    return (None, contract, parsed_duration)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line(), min_size=1, max_size=40))
def test_classification_matches_python_json(spark, lines):
    rows = [("landing/x/20240301.json", i + 1, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = {r["line_no"]: (r["reason"], r["contract"], r["duration"]) for r in classify_log_lines(df).collect()}
    for i, text in enumerate(lines):
        want = brute_force(text)
        reason, contract, duration = got[i + 1]
        assert reason == want[0], (text, got[i + 1], want)
        if want[0] not in ("not_json", "no_source"):
            assert (contract, duration) == (want[1], want[2]), (text, got[i + 1], want)
