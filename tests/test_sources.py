"""Price files on storage, file-level validation, request bodies and the live bars upsert."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tickframe.operators.linear import LinearModel, LinearTerm
from tickframe.plans.scoring import score_requests_frame
from tickframe.sources import price_lines as pl
from tickframe.sources import quotes as q


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_files_load_by_header_name(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _write(root, "data/stocks/aa.us.txt",
           "Date,Open,High,Low,Close,Volume,OpenInt\n"
           "2020-01-03,3,3,3,3,30,0\n2020-01-01,1,1,1,1,10,0\n2020-01-02,2,2,2,2,20,0\n")
    _write(root, "data/deep/er/bb.us.txt",
           "Date,Close,Volume,Open,High,Low,OpenInt,Extra\n2020-01-01,5.5,100,5,6,4,0,zz\n")
    _write(root, "data/x.txt", "Date,Open,High,Low,Close,Volume\n2020-01-01,7,7,7,7,70\n")
    _write(root, "data/notes.csv", "Date,Open,High,Low,Close,Volume\n2020-01-01,1,1,1,1,1\n")
    lines = pl.lines_from_csv(spark, root)
    bars = {(r["symbol"], r["date"]): r for r in pl.load_bars(lines).collect()}
    assert set(s for s, _ in bars) == {"aa", "bb", "x.txt"}
    bb = bars[("bb", datetime.date(2020, 1, 1))]
    assert (bb["open"], bb["high"], bb["low"], bb["close"], bb["volume"]) == (5.0, 6.0, 4.0, 5.5, 100)
    assert bars[("x.txt", datetime.date(2020, 1, 1))]["open_int"] is None
    assert pl.count_price_files(lines).collect()[0][0] == 3


def test_a_file_cut_over_several_tasks_gives_the_same_lines(spark):
    root, rng = tempfile.mkdtemp(prefix="run-"), random.Random(1)
    rows = [["" if i % 50 == 7 else f"2020-01-{i % 28 + 1:02},{i},{rng.randrange(10 ** (1 + i % 9))},x,5,é" for i in range(n)] for n in (700, 3, 90)]
    for i, lines in enumerate(rows):
        _write(root, f"d/f{i}.us.txt", "\r\n".join(["Date,Close,Volume,High,Low,Note", *lines]) + "\n" * (i % 2))
    want = sorted((f"d/f{i}.us.txt", n, *(line.split(",")[k] for k in (0, 1, 2))) for i, lines in enumerate(rows)
                  for n, line in enumerate(lines, 1) if line)
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "900b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = pl.lines_from_csv(spark, root)
            assert sorted(tuple(r) for r in found.select("file_path", "line_no", "date", "close", "volume").collect()) == want
            assert {r.header for r in found.select("header").distinct().collect()} == {"Date,Close,Volume,High,Low,Note"}
        assert spark.read.option("recursiveFileLookup", "true").text(root).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)


def test_bad_files_are_rejected_with_their_reason(spark):
    root = tempfile.mkdtemp(prefix="run-")
    good = "Date,Open,High,Low,Close,Volume\n2020-01-01,1,1,1,1,10\n2020-01-02,2,2,2,2,20\n"
    _write(root, "ok.us.txt", good)
    _write(root, "empty.us.txt", "")
    _write(root, "noclose.us.txt", "Date,Open,High,Low,Volume\n2020-01-01,1,1,1,10\n")
    _write(root, "text.us.txt", "Date,Open,High,Low,Close,Volume\n2020-01-01,1,1,1,\"1,024.50\",10\n"
           .replace('"', ""))
    _write(root, "dash.us.txt", "Date,Open,High,Low,Close,Volume\n2020-01-01,1,1,1,-,10\n")
    _write(root, "usdate.us.txt", "Date,Open,High,Low,Close,Volume\n01/02/2020,1,1,1,1,10\n")
    _write(root, "dup.us.txt", "Date,Open,High,Low,Close,Volume\n2020-01-01,1,1,1,1,10\n2020-01-01,1,1,1,1,10\n")
    _write(root, "a/twin.us.txt", good)
    _write(root, "b/twin.us.txt", good)
    _write(root, "missing.us.txt", "Date,Open,High,Low,Close,Volume\n2020-01-01,1,1,1,N/A,10\n,1,1,1,1,1\n")
    lines = pl.lines_from_csv(spark, root)
    verdicts = pl.file_verdicts(pl.typed_lines(lines))
    reasons = {r["file_path"]: r["reason"] for r in pl.rejected_files(verdicts).collect()}
    assert reasons == {
        "noclose.us.txt": "missing_column", "text.us.txt": "bad_number", "dash.us.txt": "bad_number",
        "usdate.us.txt": "bad_date", "dup.us.txt": "duplicate_date",
        "a/twin.us.txt": "duplicate_symbol", "b/twin.us.txt": "duplicate_symbol",
    }
    bars = pl.load_bars(lines).collect()
    assert {r["symbol"] for r in bars} == {"ok", "missing"}
    missing = [r for r in bars if r["symbol"] == "missing"]
    assert len(missing) == 1 and missing[0]["close"] is None


MODEL = LinearModel(1, "test", 0.5, tuple(
    LinearTerm(i, f"f{i}", 0.0, 1.0, 1.0 if i == 0 else 0.0) for i in range(15)))


def test_request_bodies(spark):
    # Made-up request bodies, valid and malformed, for the test.
    ok = "[" + ", ".join(["1"] * 15) + "]"
    neg = "[" + ", ".join(["-2.5e0"] + ["0"] * 14) + "]"
    bodies = [
        (1, '{"features": %s}' % ok),
        (2, '{"features": %s, "note": "x"}' % neg),
        (3, '{"features": [' + ", ".join(["1"] * 14) + "]}"),
        (4, '{"features": [' + ", ".join(["1"] * 18) + "]}"),
        (5, '{"features": ["1"' + ", 1" * 14 + "]}"),
        (6, '{"features": [null' + ", 1" * 14 + "]}"),
        (7, '{"features": [1, 2'),
        (8, ""),
        (9, '{"Features": %s}' % ok),
        (10, '{"features": [NaN' + ", 1" * 14 + "]}"),
        (11, '{"features": [true' + ", 1" * 14 + "]}"),
        (12, '{"features": [[1]' + ", 1" * 14 + "]}"),
        (13, ok),
        (14, '{"features": [−1' + ", 1" * 14 + "]}"),
    ]
    df = spark.createDataFrame([(i, datetime.datetime(2025, 1, 1), "c", b) for i, b in bodies],
                               "request_id bigint, received_at timestamp, client string, body string")
    out = {r["request_id"]: r for r in score_requests_frame(df, MODEL).collect()}
    assert (out[1]["prediction"], out[1]["signal"], out[1]["error"]) == (1, "UP", None)
    assert (out[2]["prediction"], out[2]["signal"], out[2]["error"]) == (0, "DOWN", None)
    for i in range(3, 15):
        assert out[i]["prediction"] is None and out[i]["signal"] is None and out[i]["error"], i


def test_upsert_keeps_latest_pull_and_is_idempotent(spark):
    ts = datetime.datetime
    schema = ("pull_id bigint, fetched_at timestamp, ingested_at timestamp, symbol string, "
              "bar_date date, open double, high double, low double, close double, volume bigint")
    d = datetime.date(2025, 3, 3)
    pulls = spark.createDataFrame([
        (1, ts(2025, 3, 3, 15), ts(2025, 3, 3, 15), "QZV", d, 10.0, 11.0, 9.0, 10.5, 100),
        (2, ts(2025, 3, 4, 9), ts(2025, 3, 7, 9), "QZV", d, 10.0, 12.0, 9.0, None, 150),
        (2, ts(2025, 3, 4, 9), ts(2025, 3, 7, 9), "QZV", d, 10.0, 12.0, 9.0, None, 150),
        (3, ts(2025, 3, 4, 9), ts(2025, 3, 4, 9), "ABC", d, 1.0, 1.0, 1.0, 1.0, 5),
    ], schema)
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "live")
    first = {(r["symbol"], r["bar_date"]): r for r in q.upsert(spark, table, pulls).collect()}
    assert first[("QZV", d)]["pull_id"] == 2 and first[("QZV", d)]["close"] is None
    again = q.upsert(spark, table, pulls)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.values()))
    assert q.read_live(spark, table).count() == 2


def test_parse_helpers_treat_tokens_as_missing(spark):
    df = spark.createDataFrame([("NA",), ("",), (" ",), ("1e3",), ("-.5",), ("1,0",)], "x string")
    got = [(r[0], r[1]) for r in df.select(F.col("x"), pl.C.parse_decimal("x")).collect()]
    assert got == [("NA", None), ("", None), (" ", None), ("1e3", 1000.0), ("-.5", -0.5), ("1,0", None)]
    bad = [r[0] for r in df.select(pl.C.bad_decimal("x")).collect()]
    assert bad == [False, False, True, False, False, True]


def test_verdicts_hold_for_hot_files_and_many_copies(spark):
    # Made-up lines: one large file whose last date repeats, one large clean
    # file, and a ticker copied into 40 folders.
    start = datetime.date(2000, 1, 3)
    header = "Date,Open,High,Low,Close,Volume"

    def rows(path, n, repeat_last=False):
        out = []
        for i in range(n):
            d = (start + datetime.timedelta(days=i)).isoformat()
            out.append((path, i + 1, header, d, "1", "1", "1", "1", "10", None))
        if repeat_last:
            out.append((path, n + 1, header, out[-1][3], "1", "1", "1", "1", "10", None))
        return out

    data = rows("hot.us.txt", 3000, repeat_last=True) + rows("big.us.txt", 3000)
    for k in range(40):
        data += rows(f"backup/{k}/cc.us.txt", 30)
    lines = spark.createDataFrame(
        data, "file_path string, line_no int, header string, date string, open string, "
              "high string, low string, close string, volume string, open_int string")
    verdicts = {r["file_path"]: r["reason"]
                for r in pl.file_verdicts(pl.typed_lines(lines)).collect()}
    assert verdicts["hot.us.txt"] == "duplicate_date"
    assert verdicts["big.us.txt"] is None
    assert {verdicts[f"backup/{k}/cc.us.txt"] for k in range(40)} == {"duplicate_symbol"}
    bars = pl.load_bars(lines)
    assert bars.count() == 3000
    assert bars.select("symbol").distinct().collect()[0][0] == "big"


def test_identical_files_match_brute_force(spark):
    # Made-up lines: three exact copies, a near copy that differs only by a
    # NULL against an empty field, one with two lines' numbers swapped, and
    # an unrelated file.
    header = "Date,Open,High,Low,Close,Volume"
    base = [(1, "2020-01-01", "1", "10"), (2, "2020-01-02", "2", "20")]

    def file(path, rows):
        return [(path, n, header, d, c, c, c, c, v, None) for n, d, c, v in rows]

    data = (file("a/x.us.txt", base) + file("b/x.us.txt", base) + file("c/x.us.txt", base)
            + file("d/x.us.txt", [(1, "2020-01-01", "1", "10"), (2, "2020-01-02", "2", "20")])
            + file("e/x.us.txt", [(2, "2020-01-01", "1", "10"), (1, "2020-01-02", "2", "20")])
            + file("f/y.us.txt", [(1, "2021-01-01", "5", "50")]))
    data = [r if r[0] != "d/x.us.txt" or r[1] != 2 else r[:9] + ("",) for r in data]
    schema = ("file_path string, line_no int, header string, date string, open string, "
              "high string, low string, close string, volume string, open_int string")
    got = sorted(tuple(r) for r in pl.identical_files(spark.createDataFrame(data, schema)).collect())
    content = {}
    for r in data:
        content.setdefault(r[0], []).append(r[1:])
    groups = {}
    for path, rows in content.items():
        groups.setdefault(tuple(sorted(rows)), []).append(path)
    want = sorted((p, p.split("/")[-1].replace(".us.txt", ""), min(g), len(g))
                  for g in groups.values() if len(g) > 1 for p in g)
    assert got == want
    assert [r[0] for r in got] == ["a/x.us.txt", "b/x.us.txt", "c/x.us.txt"]
