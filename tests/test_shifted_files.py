"""CSV files whose values stand under the wrong header."""

from __future__ import annotations

import datetime as dt

from regcoda.plans.traffic import load_filings
from regcoda.sources import SCHEMAS
from regcoda.sources.csv_files import write_csv


def test_each_file_is_put_right_by_its_own_values(spark, tmp_path):
    # Made-up filings; some codes are odd, but most have the usual size.
    columns = SCHEMAS["traffic_segments"].fieldNames()
    filing = lambda i, codes: (i, 2023, 1, *codes, "F", 1, None, 5, 0.1 + i, dt.datetime(2023, 2, 1, 1, 2, 3, i))
    codes = [("AB", "JFK", "LHR"), ("CD", "LHR", "YYZ"), (" EF", "X", ""), ("GH", None, "OSLO")]
    rows = [filing(i, codes[i % 4]) for i in range(12)]
    turned = lambda r, n: r[:3] + tuple((r[3:6] * 2)[n:n + 3]) + r[6:]
    for shift in range(3):
        part = [turned(r, shift) for r in rows[4 * shift:4 * shift + 4]]
        write_csv(spark.createDataFrame(part, SCHEMAS["traffic_segments"]).coalesce(1), f"{tmp_path}/in/{shift}")
    with open(f"{tmp_path}/in/0/part-odd.csv", "w") as file:
        file.write(",".join(columns) + "\n" + "no number" + "," * 11 + "\n")
    loaded = load_filings(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")
    assert loaded.columns == columns
    assert sorted(map(tuple, loaded.collect())) == rows
    files = spark.read.parquet(f"{tmp_path}/out/files").collect()
    assert sorted((r["shift"], r.repaired, r.n_rows) for r in files) == [(0, False, 4), (1, True, 4), (2, True, 4)]
    assert [r.unfit_record for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == ["no number" + "," * 11]
