"""Account ratios on small made-up entries, the economics run, and CSV files that don't fit."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from regcoda.operators import economics as ec
from regcoda.plans import economics
from regcoda.sources import SCHEMAS
from regcoda.sources.csv_files import read_csv, write_csv
from tests.conftest import data


def test_account_ratios_use_current_entries_of_complete_months(spark):
    # Made-up bookings: entry 2 replaces entry 1, entry 3 is repeated, and March lacks its turns.
    rows = [(1, "AB", 2023, 1, "handling_bag_fees", 900, None), (2, "AB", 2023, 1, "handling_bag_fees", 100, 1),
            (3, "ab ", 2023, 1, "handling_passenger_fees", 200, None), (3, "ab ", 2023, 1, "handling_passenger_fees", 200, None),
            (4, "AB", 2023, 1, "turns", 10, None), (5, "AB", 2023, 3, "handling_bag_fees", 5000, None),
            (6, "AB", 2023, 3, "handling_passenger_fees", 5000, None), (7, "XYZ", 2023, 1, "landing_fees", 50, None),
            (8, "XYZ", 2023, 1, "movements", 0, None), (9, "XYZ", 2024, 1, "landing_fees", None, None)]
    df = spark.createDataFrame(rows, "entry_id long, party_code string, year int, month int, item string, amount long, replaces_id long")
    assert [tuple(r) for r in ec.account_ratios(df).collect()] == [("AB", 2023, "handling_cost_per_turn", 30.0)]


def test_ratio_kpis_equal_plain_sums(spark):
    # Made-up accounts of a carrier and an airport: January and February are complete, March lacks its expense.
    booked = {("AB", 1): {"passenger_revenue": 900, "operating_expense": 600, "transactions": 50, "disputed_transactions": 2},
              ("AB", 2): {"passenger_revenue": 300, "operating_expense": 500, "transactions": 30, "disputed_transactions": 0},
              ("AB", 3): {"passenger_revenue": 7000},
              ("XYZ", 1): {"capital_return": 70, "depreciation": 20, "operating_expense": 50, "other_revenue": 80, "passengers": 5}}
    rows = [(p, 2023, m, item, n) for (p, m), items in booked.items() for item, n in items.items()]
    entries = [(i, *row, None) for i, row in enumerate(rows)]
    # Two entries were replaced by others, one is repeated, one has no amount, and one carrier has no traffic.
    entries += [(100, "AB", 2023, 1, "passenger_revenue", 10_000, None), (101, " ab", 2023, 1, "passenger_revenue", 100, 100), entries[0],
                (102, "XYZ", 2023, 1, "other_revenue", None, None), (103, "CD", 2023, 1, "passenger_revenue", 5, None)]
    accounts = spark.createDataFrame(entries, "entry_id long, party_code string, year int, month int, item string, amount long, replaces_id long")
    filings = [("AB", 2023, 1, 100, 80, 2.0), ("AB", 2023, 1, 10, 5, 30.0), ("AB", 2023, 3, 100, 50, 1.0), ("AB", 2023, 4, 900, 800, 9.0), ("AB", 2023, 1, 9, 9, None)]
    filings = spark.createDataFrame(filings, "carrier_code string, year int, month int, seats long, passengers long, distance_km double")
    at = lambda month: dt.datetime(2023, month, 1, 12)
    sector = lambda carrier, km: (carrier, "P", "Q", km, None)
    tickets = spark.createDataFrame(
        [(1, "AB", "P", "Q", 100, [sector("AB", 30), sector("CD", 10)], at(1)), (2, "ab ", "P", "Q", 300, [sector("AB", 10)], at(2)),
         (3, "AB", "Q", "P", 50, [sector("AB", 10)], at(3)), (4, "AB", "Q", "P", None, None, at(3))], SCHEMAS["tickets"])
    flights = [(i, i, "AB", "P", "Q", "EU", 900, people, None, at(5), at(5), at(5) + dt.timedelta(minutes=late), at(6))
               for i, (people, late) in enumerate([(10, 200), (30, 5)])]
    latest = ec.latest_reports(spark.createDataFrame(flights, SCHEMAS["flight_reports"]))
    got = {(r.party_code, r.kpi): r.value for r in ec.declared_kpis(accounts, filings, tickets, latest).collect()}
    january, march = (80 * 2 + 5 * 30, 100 * 2 + 10 * 30), (50, 100)
    cost, earned = 600 / january[1], 1000 / january[0]
    assert got == pytest.approx({
        ("AB", "yield"): (1000 + 7000) / (january[0] + march[0]), ("AB", "unit_revenue"): (1000 + 7000) / (january[1] + march[1]),
        ("AB", "unit_cost"): cost, ("AB", "break_even_load_factor"): cost / earned, ("AB", "dispute_rate"): 2 / 80,
        ("AB", "chargeback_cost"): 2 / 80 * (1000 + 300), ("XYZ", "regulated_charge_per_passenger"): 12.0,
        # Fares of 100 and 300 on one route, a single fare on the other.
        ("AB", "fare_gini"): (0.25 * 2 + 0) / 3, ("AB", "own_fare_share"): (75 + 300 + 50) / 450, ("AB", "delay_cost_per_passenger"): 250 * 10 / 40})


def test_run_writes_the_rows_of_its_queries(spark, tmp_path):
    base = data("odd")
    for _ in range(2):
        counts = {r.table_name: r.n_rows for r in economics.economics_job(spark, base, str(tmp_path)).collect()}
    assert set(counts) == {"declared_kpi_ratios", "fare_dispersion", "proration_shares", "interline_balances",
                           "delay_compensation", "slot_deviation"}
    for name in ("declared_kpi_ratios", "fare_dispersion", "proration_shares", "slot_deviation"):
        assert counts[name] == getattr(economics, name)(spark, base).count()


def test_csv_keeps_odd_text_and_marks_unfit_records(spark, tmp_path):
    schema = SCHEMAS["var_points"]
    texts = ["", None, " a ", 'say "x"', "back\\slash\\", "\\\"", "line\r\nbreak\rand\n", "None", "NA", "null", "é,;", '""', "#x"]
    path = os.path.join(tmp_path, "csv")
    write_csv(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], schema).coalesce(1), path)
    back = read_csv(spark, path, schema).cache()
    assert [r.tp_code for r in back.orderBy("var_id").collect()] == texts
    assert back.where("unfit_record is not null").count() == 0
    back.unpersist()
    with open(os.path.join(path, "part-more.csv"), "w") as file:
        file.write("var_id,tp_code,link_pos\nnot a number,TP01,1\n")
    again = read_csv(spark, path, schema).cache()
    assert [r.unfit_record for r in again.where("unfit_record is not null").collect()] == ["not a number,TP01,1"]
