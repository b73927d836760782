"""The log parser agrees with Python's regex engine on generated lines."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsmith.functions import accesslog as al
from logsmith.plans import weblog

# Python's \Z is the end of the text, as \z is in Java.
PY_PATTERN = re.compile(al.COMBINED_LOG_PATTERN.replace(r"\z", r"\Z"))

# Field text: mostly well formed, sometimes with a character that breaks the field.
SOLID = st.sampled_from(list('ab9/.?=&%-"é[]()'))
BREAKING = st.sampled_from(["\x0b", "\t", " ", "\r", '"', "]"])


@st.composite
def token(draw):
    text = draw(st.text(SOLID, min_size=1, max_size=6))
    if draw(st.integers(0, 9)) == 0:
        text += draw(BREAKING) + draw(st.text(SOLID, max_size=2))
    return text


@st.composite
def quoted(draw):
    text = draw(st.text(st.sampled_from(list("ab -\\é") + ["\x0b", "\r"]), max_size=8))
    if draw(st.integers(0, 9)) == 0:
        text += '"'
    return text


@st.composite
def log_lines(draw):
    stamp = draw(st.sampled_from(["18/Sep/2013:06:49:57 +0000", "31/Feb/2013:00:00:00 +0800",
                                  "", "x y", "29/Oct/2025:23:59:59 -0130"]))
    parts = [draw(token()), " - ", draw(token()), " [", stamp, '] "', draw(token()), " ",
             draw(token())]
    if draw(st.booleans()):
        parts += [" ", draw(token())]
    parts += ['" ', draw(st.sampled_from(["200", "404", "000", "20", "2000", "abc"])), " ",
              draw(token()), ' "', draw(quoted()), '" "', draw(quoted()), '"']
    parts.append(draw(st.sampled_from(["", "", " 0.003", " x\ty", "x", " \r", ' "q"', "\r"])))
    return "".join(parts)


FIELDS = list(al.ACCESS_LOG_FIELDS)


def expected_fields(line):
    m = PY_PATTERN.match(line)
    if not m:
        return False, {f: None for f in FIELDS}
    out = {}
    for f, g in al.ACCESS_LOG_FIELDS.items():
        text = m.group(g)
        if f == "status":
            out[f] = int(text)
        elif f == "protocol":
            out[f] = text or None
        else:
            out[f] = text
    return True, out


@settings(max_examples=40, deadline=None)
@given(st.lists(log_lines(), min_size=1, max_size=12))
def test_parse_matches_python_regex(spark, lines):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)],
                               "file string, line_offset bigint, value string")
    parsed = {r.line_offset: r for r in weblog.parse_access_log(df).collect()}
    for i, line in enumerate(lines):
        valid, fields = expected_fields(line)
        row = parsed[i]
        assert row.valid == valid, line
        for f in FIELDS:
            assert row[f] == fields[f], (line, f)
    # The one-field path (no rewrite) proves validity from the request field.
    views = {r.url: r.views for r in weblog.page_views(df).collect()}
    expect = {}
    for line in lines:
        valid, fields = expected_fields(line)
        if valid:
            req = fields["request"]
            url = req.split("?", 1)[0] if req.find("?") > 0 else req
            expect[url] = expect.get(url, 0) + 1
    assert views == expect


def test_agent_only_report_counts_valid_lines(spark, lines_df):
    # Made-up lines for the test: an empty agent on a valid line and an invalid line.
    good = '1.2.3.4 - - [18/Sep/2013:06:49:57 +0000] "GET /x HTTP/1.1" 200 5 "-" ""'
    rows = [("f", 0, good), ("f", 1, "junk"), ("f", 2, good.replace('""', '"ua"'))]
    got = {r.http_user_agent: r.hits for r in weblog.hits_by_user_agent(lines_df(rows)).collect()}
    assert got == {"": 1, "ua": 1}
    assert weblog.valid_requests(lines_df(rows), ["http_user_agent"]).where(
        F.col("http_user_agent").isNull()).count() == 0
