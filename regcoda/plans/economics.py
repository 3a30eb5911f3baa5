"""Economics jobs: fares, proration and clearing of tickets, account ratios, delays and slots of flights."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from regcoda.operators import economics as ec
from regcoda.operators import traffic as tr
from regcoda.plans.statistics import manifest
from regcoda.session import in_new_run, write_table
from regcoda.sources import read_table

log = logging.getLogger(__name__)

SHARE_COLUMNS = ["ticket_id", "sector_no", "seller_code", "carrier_code", "share", "amount"]


def fare_dispersion(spark: SparkSession, base: str) -> DataFrame:
    return ec.fare_dispersion(read_table(spark, base, "tickets"))


def quarantine_tickets(tickets: DataFrame, out_dir: str) -> DataFrame:
    """Write the tickets whose fare can't be split, with the reason."""
    reason = ec.proration_reason()
    left_out = write_table(tickets.where(reason.isNotNull()).withColumn("reason", reason), f"{out_dir}/ticket_quarantine")
    log.info("proration: %d tickets quarantined", left_out.count())
    return left_out


def proration_shares(spark: SparkSession, base: str) -> DataFrame:
    tickets = read_table(spark, base, "tickets")
    in_new_run(spark, "proration", base, lambda out: quarantine_tickets(tickets, out))
    return ec.proration_shares(tickets).select(*SHARE_COLUMNS)


def interline_balances(spark: SparkSession, base: str) -> DataFrame:
    return ec.interline_balances(ec.proration_shares(read_table(spark, base, "tickets")))


def delay_compensation(spark: SparkSession, base: str) -> DataFrame:
    return ec.delay_compensation(ec.latest_reports(read_table(spark, base, "flight_reports")))


def slot_deviation(spark: SparkSession, base: str) -> DataFrame:
    return ec.slot_deviation(ec.latest_reports(read_table(spark, base, "flight_reports")))


def account_ratios(spark: SparkSession, base: str) -> DataFrame:
    return ec.account_ratios(read_table(spark, base, "account_entries"))


def rulebook_comparison(spark: SparkSession, base: str) -> DataFrame:
    return ec.rulebook_comparison(ec.latest_reports(read_table(spark, base, "flight_reports")))


def _declared_kpis(spark: SparkSession, base: str, flights: DataFrame) -> DataFrame:
    filings = tr.traffic_clean(read_table(spark, base, "traffic_segments"))[0]
    return ec.declared_kpis(read_table(spark, base, "account_entries"), filings, read_table(spark, base, "tickets"), flights)


def declared_kpi_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Charges, yield, unit revenue and cost, break-even load factor and the other ratio KPIs per party and year."""
    return _declared_kpis(spark, base, ec.latest_reports(read_table(spark, base, "flight_reports")))


def economics_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write every economics table and the ticket quarantine; returns the manifest."""
    tickets = read_table(spark, base, "tickets")
    quarantine_tickets(tickets, out_dir)
    flights = write_table(ec.latest_reports(read_table(spark, base, "flight_reports")), f"{out_dir}/_latest_reports")
    shares = ec.proration_shares(tickets)
    tables = {
        "declared_kpi_ratios": _declared_kpis(spark, base, flights),
        "fare_dispersion": ec.fare_dispersion(tickets),
        "proration_shares": shares.select(*SHARE_COLUMNS),
        "interline_balances": ec.interline_balances(shares),
        "delay_compensation": ec.delay_compensation(flights),
        "slot_deviation": ec.slot_deviation(flights),
    }
    return manifest(spark, {name: write_table(df, f"{out_dir}/{name}") for name, df in tables.items()})


def economics_run(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "economics", base, lambda out: economics_job(spark, base, out))
