"""The log of what each export brought, against going through the files one by one."""

import datetime as dt

from postingkit import jobs
from postingkit.plans import exports as E


def _replayed(records, order):
    held, rows = {}, set()
    for export in order:
        mine = {(r["job_id"], r["posting_type"], r["posting_updated"]) for r in records if r["export_id"] == export}
        mine = {key for key in mine if None not in key}
        for job, kind, updated in mine:
            known = held.get((job, kind))
            change = "new" if known is None else "revised" if updated > known else "repeated" if updated == known else "outdated"
            rows.add((export, job, kind, updated, change, known))
        for job, kind, updated in mine:
            held[job, kind] = max(updated, held.get((job, kind), updated))
    return rows


def test_changes_match_a_replay_of_the_files(spark, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/posting_exports.parquet")
    order = [r["export_id"] for r in sorted(exports.select("export_id", "exported_at").collect(), key=lambda r: (r[1], r[0]))]
    rows = jobs.export_changes(spark, odd_dir).collect()
    want = _replayed(E.export_records(exports).collect(), order)
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_every_kind_of_change(spark):
    # Made-up files; two are written at the same time and count by their number.
    head = "Job ID,Posting Type,Posting Updated," + ",".join(c for c in E.P.POSTING_COLUMNS if c not in E.P.VERSION_KEY) + "\n"
    lines = lambda *days: head + "".join(f"7,External,2024-01-0{d}T00:00:00.000\n" for d in days)
    files = [(1, "a", 1, lines(3, 3, 2)), (3, "b", 2, lines(3, 4)), (2, "c", 2, lines(1)), (4, "d", 3, lines(5) + "8,,\n")]
    exports = spark.createDataFrame([(i, n, dt.datetime(2024, 2, t), x) for i, n, t, x in files], E.EXPORTS_SCHEMA)
    got = sorted((r["export_id"], r["posting_updated"].day, r["change"], r["held_updated"] and r["held_updated"].day) for r in E.export_changes(exports).collect())
    assert got == [(1, 2, "new", None), (1, 3, "new", None), (2, 1, "outdated", 3), (3, 3, "repeated", 3), (3, 4, "revised", 3), (4, 5, "revised", 4)]


def test_a_lasting_table_keeps_the_newest_version(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/postings.parquet")
    times = sorted(r[0] for r in raw.select("posting_updated").collect())
    middle = times[len(times) // 2]
    for name, part in (("new", raw.where(raw["posting_updated"] >= middle)), ("old", raw.where(raw["posting_updated"] < middle))):
        part.write.parquet(f"{tmp_path}/{name}/postings.parquet")
    merged = [jobs.latest_posting_versions(spark, f"{tmp_path}/{name}", f"{tmp_path}/table") for name in ("new", "old")][-1]
    whole = jobs.latest_posting_versions(spark, odd_dir)
    assert merged.count() == whole.count() and merged.exceptAll(whole).count() == 0
