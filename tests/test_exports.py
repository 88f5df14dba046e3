"""Export line parsing against a plain Python parser of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import re

from events import jobs_of
from funnelspark.plans import run
from funnelspark.session import new_work_path
from funnelspark.sources.exports import EXPORT_HEADER, classify_lines

# Made-up export lines: good, quoted, malformed and blank ones.
LINES = [
    "\ufeff" + EXPORT_HEADER,
    "2025-10-01 00:14:39 UTC,view,100,2000,a.b,acme,12.50,7,abc-1",
    '2025-10-01 00:15:00 UTC,cart,101,2000,,"acme, ltd",3,8,abc-2\r',
    '2025-10-01 00:16:00 UTC,view,102,2000,a.b,"say ""hi""",.5,,abc-3',
    "",
    EXPORT_HEADER,
    "2025/10/03 25:61:00,view,103,2000,a.b,acme,1.0,9,abc-4",
    "2025-02-30 10:00:00 UTC,view,104,2000,a.b,acme,1.0,9,abc-5",
    "2025-10-01 10:00:60 UTC,view,104,2000,a.b,acme,1.0,9,abc-5",
    "2025-10-01 10:00:00 UTC,view,N/A,2000,a.b,acme,1.0,9,abc-6",
    "2025-10-01 10:00:00 UTC,view,105,2000,a.b,acme,12.5.0,9,abc-7",
    "2025-10-01 10:00:00 UTC,view,106,2000,a.b,acme,1.0,9",
    "2025-10-01 10:00:00 UTC,view,107,2000,a.b,acme,1.0,9,abc-8,",
    "2025-10-01 10:00:00 UTC,view,99999999999999999999,2000,a.b,nørdvik,1.0,9,abc-9",
    "2025-10-01 10:00:00 UTC,,,,,,,,",
]


def _py(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None, None
    if (text[1:] if text.startswith("\ufeff") else text) == EXPORT_HEADER:
        return "header", None, None
    fields = next(csv.reader([text]))
    if len(fields) != 9:
        return "data", "field_count", None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) UTC", fields[0])
    try:
        when = dt.datetime(*map(int, m.groups())) if m else None
    except ValueError:
        when = None
    if when is None:
        return "data", "event_time", None
    for i in (2, 3, 7):
        f = fields[i]
        if f and not (re.fullmatch(r"[+-]?[0-9]+", f) and -2**63 <= int(f) < 2**63):
            return "data", "number", None
    if fields[6] and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", fields[6]):
        return "data", "number", None
    return "data", None, [None if f == "" else f for f in fields]


def test_lines_classified_like_plain_parser(spark):
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(LINES)],
                               "file_name string, line_no long, line string")
    got = {r["line_no"]: r for r in classify_lines(df).collect()}
    for i, line in enumerate(LINES):
        kind, reason, fields = _py(line)
        r = got[i + 1]
        assert (r["kind"], r["reason"]) == (kind, reason), line
        if fields is not None:
            assert r["event_type"] == fields[1] and r["brand"] == fields[5] and r["user_session"] == fields[8]
            assert r["product_id"] == (int(fields[2]) if fields[2] else None)
            assert r["price"] == (float(fields[6]) if fields[6] else None)
    assert got[3]["brand"] == "acme, ltd" and got[4]["brand"] == 'say "hi"'


def test_csv_reader_parses_and_quarantines(spark, tmp_path):
    from funnelspark.sources.files import parsed_rows, quarantined_rows, read_event_csv
    # Made-up export file: a byte-order mark, a quoted brand, a repeated header and bad rows.
    text = "\n".join(["\ufeff" + EXPORT_HEADER,
                      "2025-10-01 00:14:39 UTC,view,100,2000,a.b,acme,12.50,7,abc-1",
                      '2025-10-01 00:15:00 UTC,cart,101,2000,,"acme, ltd",3,8,abc-2\r',
                      EXPORT_HEADER,
                      "2025/10/03 25:61:00,view,103,2000,a.b,acme,1.0,9,abc-4",
                      "2025-10-01 10:00:00 UTC,view,N/A,2000,a.b,acme,1.0,9,abc-6",
                      ""]) + "\n"
    path = tmp_path / "events_2025-10_000.csv"
    path.write_text(text, encoding="utf-8")
    rows = read_event_csv(spark, str(path)).cache()
    good = parsed_rows(rows).collect()
    bad = quarantined_rows(rows).collect()
    assert sorted(r["product_id"] for r in good) == [100, 101]
    assert {r["brand"] for r in good} == {"acme", "acme, ltd"}
    assert len(bad) == 2
    rows.unpersist()


def _made_up_files(spark, count):
    """Export files of two good lines each, made up for the test."""
    line = "2025-10-01 00:00:0{} UTC,{},1,2,a.b,c,1.5,{},s{}"
    return spark.createDataFrame([(f"f{i:02d}.csv", n, line.format(n, kind, i, i)) for i in range(count)
                                  for n, kind in ((1, "view"), (2, "purchase"))],
                                 "file_name string, line_no long, line string").coalesce(1)


def test_ingestion_takes_no_more_jobs_for_more_files(spark):
    def jobs_for(count):
        lines, path = _made_up_files(spark, count), new_work_path(spark, "many-files")
        return jobs_of(spark, lambda: run.ingest_exports(spark, lines, path))
    assert jobs_for(12) <= jobs_for(3) + 2
