"""Property tests: text rules on Spark agree with plain-Python versions on random input."""

import calendar
import csv
import io
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postingkit.functions.dates import parse_iso_date
from postingkit.plans import postings as P

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_date(text):
    if text is None:
        return None
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ].*)?", t, re.S)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    if y == 0 or not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1]):
        return None
    return dt.date(y, mo, d)


date_texts = st.one_of(
    st.none(),
    st.builds(
        lambda pre, y, m, d, sep, tail, post: f"{pre}{y}-{m}-{d}{sep}{tail}{post}",
        st.sampled_from(["", " ", "\t", "\n "]),
        st.integers(1000, 2999).map(str),
        st.sampled_from(["1", "01", "2", "02", "12", "13", "00", "7"]),
        st.sampled_from(["1", "01", "28", "29", "30", "31", "32", "00"]),
        st.sampled_from(["", "T", " ", "x", "/"]),
        st.sampled_from(["", "00:00:00.000", "10:23", "junk"]),
        st.sampled_from(["", " ", "\n"]),
    ),
    st.text(alphabet="0123456789-/T :na", max_size=14),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert got == [py_date(t) for t in texts]


STOP = set(P.SKILL_STOPWORDS)
STRIP = set(P.SKILL_STRIP_CHARS)


def py_tokens(text):
    if text is None:
        return []
    out = []
    for tok in re.split(r"[,;/|]+", text.lower()):
        tok = tok.strip(" ")
        tok = "".join(ch for ch in tok if ch not in STRIP)
        if len(tok) < 2 or not re.match(r"[a-zA-Z]", tok):
            continue
        if any(ch in "\n\r\u0085\u2028\u2029" for ch in tok[:-1]):
            continue
        if tok in STOP:
            continue
        out.append(tok)
    return out


skill_lists = st.one_of(
    st.none(),
    st.lists(
        st.one_of(
            st.sampled_from(["sql", "Python", " excel ", "strong sql", "etc", "Node.js", "“GIS”", "(r)", "c++",
                             "5+ years", "– word", "tab\t", "a", "line\nbreak", "end\n", "Experience"]),
            st.text(alphabet="abcXYZ .,;/|()[]:‘’“”–—\t\n-+", max_size=8),
        ),
        max_size=6,
    ).map(lambda parts: "".join(parts)),
)


@SETTINGS
@given(st.lists(skill_lists, min_size=1, max_size=30))
def test_skill_tokens_match_python(spark, texts):
    rows = [(i, t, 1.0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, preferred_skills string, avg_salary double")
    got = sorted((r[0], r[1]) for r in P.skill_tokens(df, keep=["i"]).collect())
    want = sorted((i, tok) for i, t in enumerate(texts) for tok in py_tokens(t))
    assert got == want


PLACES = sorted(P.CITY_PLACES, key=len, reverse=True)


def py_in_city(text):
    if text is None:
        return False
    low = text.lower()
    for p in PLACES:
        for m in re.finditer(re.escape(p), low):
            before = low[m.start() - 1] if m.start() > 0 else ""
            after = low[m.end()] if m.end() < len(low) else ""
            if not (before.isalnum() or before == "_") and not (after.isalnum() or after == "_"):
                return True
    return False


locations = st.one_of(
    st.none(),
    st.lists(st.sampled_from(["Queens", "bury", "NY", ",", " ", "ny", "Bronx", "ville", "New", "York", "1",
                              "_", "Staten", "Island", "NYC", "é", ".", "Manhattan", "City"]),
             max_size=6).map("".join),
)


@SETTINGS
@given(st.lists(locations, min_size=1, max_size=40))
def test_city_filter_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, work_location string")
    got = sorted(r[0] for r in P.in_city(df).collect())
    assert got == [i for i, t in enumerate(texts) if py_in_city(t)]


COLUMNS = ["Job ID", "Business Title", "Preferred Skills", "Posting Date"]
field_text = st.text(alphabet='ab ,"\n\r\tX-1', max_size=12)


@st.composite
def csv_files(draw):
    """A made-up CSV file: random fields, header case, line endings and byte-order mark."""
    rows = draw(st.lists(st.lists(field_text, min_size=len(COLUMNS), max_size=len(COLUMNS)), min_size=1, max_size=6))
    header = [draw(st.sampled_from([c, c.upper(), c.lower()])) for c in COLUMNS]
    order = draw(st.permutations(range(len(COLUMNS))))
    ending = draw(st.sampled_from(["\n", "\r\n"]))
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=ending, quoting=csv.QUOTE_MINIMAL)
    writer.writerow([header[i] for i in order])
    for r in rows:
        writer.writerow([r[i] for i in order])
    bom = draw(st.booleans())
    return ("\ufeff" if bom else "") + out.getvalue(), rows


@SETTINGS
@given(st.lists(csv_files(), min_size=1, max_size=4))
def test_csv_parsing_round_trips(spark, files):
    from postingkit.functions.text import snake_case
    from postingkit.sources.csv_text import parse_csv_text

    names = [snake_case(c) for c in COLUMNS]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(files)], "id int, content string")
    got = sorted((tuple(r) for r in parse_csv_text(df, "content", names, keep=["id"]).collect()), key=repr)
    want = sorted(
        (tuple([i, *[(v if v != "" else None) for v in row]]) for i, (_, rows) in enumerate(files) for row in rows),
        key=repr,
    )
    assert got == want
