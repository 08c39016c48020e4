"""CSV parsing checked against Python's csv module, plus header rules and file reading."""

import csv
import io

import pytest

from postingkit.functions.text import snake_case
from postingkit.plans import exports as E
from postingkit.plans import postings as P
from postingkit.sources.csv_text import header_names, parse_csv_text


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def brute_force_records(content):
    """Every data record of one CSV text as a dict of normalized name -> text or None."""
    if content.startswith("\ufeff"):
        content = content[1:]
    rows = list(csv.reader(io.StringIO(content, newline="")))
    names = [E.EXPORT_RENAMES.get(snake_case(h), snake_case(h)) for h in rows[0]]
    out = []
    for rec in rows[1:]:
        if not rec:
            continue
        out.append({n: (v if v != "" else None) for n, v in zip(names, rec)})
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_export_records_match_python_csv(spark, request, which):
    folder = request.getfixturevalue(which)
    exports = spark.read.parquet(f"{folder}/posting_exports.parquet")
    text_cols = [c for c in P.POSTING_COLUMNS if c not in ("job_id", "num_positions", "salary_range_from",
                                                            "salary_range_to", "posting_updated", "process_date")]
    got = parse_csv_text(exports, "content", P.POSTING_COLUMNS, keep=["export_id"], renames=E.EXPORT_RENAMES)
    got_rows = sorted((tuple(r[c] for c in ["export_id", *P.POSTING_COLUMNS]) for r in got.collect()), key=_key)
    want = []
    for r in exports.select("export_id", "content").collect():
        for rec in brute_force_records(r["content"]):
            want.append(tuple([r["export_id"], *[rec.get(c) for c in P.POSTING_COLUMNS]]))
    assert got_rows == sorted(want, key=_key)
    typed = E.export_records(exports)
    assert typed.count() == len(want)
    assert dict(typed.dtypes)["job_id"] == "bigint"
    assert dict(typed.dtypes)["posting_updated"] == "timestamp"
    assert typed.where("posting_updated IS NULL").count() == 0
    assert all(isinstance(r[0], str) or r[0] is None for r in typed.select(text_cols[0]).collect())


def test_quotes_line_breaks_bom_and_crlf(spark):
    # A made-up two-record file: BOM, upper-case header, CR LF endings, a quoted field
    # holding a comma, doubled quotes and a line break, and an empty (NULL) field.
    text = '\ufeffNAME,NOTE,N\r\nann,"say ""hi"", then\r\nleave",1\r\nbob,,2\r\n\r\n'
    files = spark.createDataFrame([(7, text)], "id long, content string")
    out = parse_csv_text(files, "content", ["note", "name", "n"], keep=["id"])
    assert [tuple(r) for r in out.collect()] == [(7, 'say "hi", then\r\nleave', "ann", "1"), (7, None, "bob", "2")]


def test_header_collision_fails_naming_both(spark):
    files = spark.createDataFrame([(1, "A B,a-b\n1,2\n")], "id long, content string")
    with pytest.raises(Exception) as err:
        parse_csv_text(files, "content", ["a_b"], keep=["id"]).collect()
    assert "A B" in str(err.value) and "a-b" in str(err.value)
    with pytest.raises(Exception):
        E.export_header_names(files.withColumnRenamed("id", "export_id")).collect()


def test_header_names_positions(spark, small_dir):
    exports = spark.read.parquet(f"{small_dir}/posting_exports.parquet")
    names = E.export_header_names(exports)
    n_files = exports.count()
    assert names.count() == 25 * n_files
    row = names.where("position = 4").first()
    assert row["raw_name"].lower() == "# of positions" and row["column_name"] == "#_of_positions"


def test_export_clean_and_rejected_partition_distinct_records(spark, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/posting_exports.parquet")
    distinct = E.export_distinct(exports).count()
    assert E.export_enriched(exports).count() + E.export_rejected(exports).count() == distinct


def test_digest_dedup_matches_full_row_dedup(spark, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/posting_exports.parquet")
    full = E.export_enriched(exports).select("job_category", "avg_salary")
    pruned = E.export_enriched(exports, ["job_category"]).select("job_category", "avg_salary")
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, pruned.collect()), key=str)


def test_row_digest_equal_exactly_for_equal_rows(spark):
    from postingkit.functions.hashing import row_digest

    rows = [(1.0, None, "a"), (1.0, None, "a"), (float("nan"), None, "a"), (float("nan"), None, "a"),
            (-0.0, "x", None), (0.0, "x", None), (1.0, "", "a")]
    df = spark.createDataFrame(rows, "x double, y string, z string")
    digests = [bytes(r[0]) for r in df.select(row_digest(df, ["x", "y", "z"])).collect()]
    assert all(len(d) == 32 for d in digests)
    assert digests[0] == digests[1] and digests[2] == digests[3] and digests[4] == digests[5]
    assert len({digests[0], digests[2], digests[4], digests[6]}) == 4


def test_header_names_match_python_csv(spark, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/posting_exports.parquet")
    want = []
    for r in exports.collect():
        text = r["content"][1:] if r["content"].startswith("\ufeff") else r["content"]
        header = next(csv.reader(io.StringIO(text, newline="")))
        want += [(r["export_id"], i + 1, h, snake_case(h)) for i, h in enumerate(header)]
    got = [tuple(x) for x in E.export_header_names(exports).collect()]
    assert sorted(got) == sorted(want)


def test_files_wider_than_usual_are_read_whole(spark):
    files = spark.createDataFrame([(1, "A,Extra,B\n1,x,2\n"), (2, 'b,a\n3,"4,""\n"\n'), (3, 'x,y,b,a\n,,"5,""",6\n7')], "id long, content string")
    wide = parse_csv_text(files, "content", ["a", "b"], keep=["id"])
    assert sorted(map(tuple, wide.collect()), key=str) == [(1, "1", "2"), (2, '4,"\n', "3"), (3, "6", '5,"'), (3, None, None)]


def test_a_missing_column_fails_with_its_name_and_file(spark):
    files = spark.createDataFrame([("f1", "A,B\n1,2\n"), ("f2", "A,C\n1,x\n")], "file string, content string")
    with pytest.raises(Exception, match="'b' is missing in f2"):
        parse_csv_text(files, "content", ["a", "b"], keep=["file"]).collect()


def test_a_blank_header_name_keeps_its_position(spark):
    files = spark.createDataFrame([(1, "Job ID,,Level\n1,x,2\n"), (2, "")], "id long, content string")
    out = header_names(files, "id", "content")
    assert sorted(map(tuple, out.collect())) == [(1, 1, "Job ID", "job_id"), (1, 2, "", ""), (1, 3, "Level", "level")]
