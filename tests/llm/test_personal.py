import re

from hypothesis import given, settings
from hypothesis import strategies as st

from campusflow.llm.personal import PATTERN_KINDS, find, mask, masked, personal_data

SCHEMA = "doc_id long, text string, spans string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = [int(c) for c in text if "0" <= c <= "9"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _plain(text):
    found = [
        (m.start(), m.end(), kind)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if _valid(kind, m[0])
    ]
    return sorted(found, key=lambda x: (x[0], PATTERN_KINDS.index(x[2])))


# The numbers and addresses below are made up for the tests.
pieces = st.sampled_from(
    ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "é", "٣", "1", "25", "255", "256", "0", "4539 1488 0343 6467",
     "4539148803436467", "+1 (555) 010-9999", "10.0.0.1", "x@y.z", "://", "\n"]
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(pieces, max_size=25).map("".join))
def test_patterns_equal_a_regular_expression_scan(text):
    assert [x for x in find(text) if x[2] in PATTERN_KINDS] == _plain(text)


def test_cued_items_and_masking(spark):
    text = "Passport no: X1234567, see ftp://ann:pw@host/x or ann@host.org. Account of 12 people."
    spans = find(text)
    assert [(k, text[a:b]) for a, b, k in spans] == [
        ("account", "X1234567"), ("login", "ftp://ann:pw@host"), ("email", "ann@host.org"),
    ]
    assert mask(text, spans) == "Passport no: <account>, see <login>/x or <email>. Account of 12 people."
    rows = [(1, text, "own"), (1, text, "own"), (2, None, "own"), (3, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id, len(r.spans)) for r in personal_data(docs).collect()) == [(1, 3), (1, 3), (2, 0), (3, 0)]
    kept = {(r.doc_id, r.text, r.spans) for r in masked(docs).collect()}
    assert kept == {(1, mask(text, spans), "own"), (2, None, "own"), (3, "", None)}
    assert personal_data(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_text():
    text = "1" * 200_000 + " " + "a" * 200_000 + "@b.c"
    assert find(text) == [(200_001, 400_005, "email")]
