"""Monthly traffic filings: cleaning, load factors and two-carrier monthly states.

Filings are keyed by (year, month, carrier, origin, destination, class); the
latest filing per key wins through one partial-aggregated max over a struct,
so repeats and late corrections collapse before the shuffle.  All later
tables are group-bys over the clean table; the monthly state table has at
most twelve rows per carrier pair and year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regcoda.functions.cols import norm_upper

FILING_KEY = ["year", "month", "carrier_code", "origin", "destination", "service_class"]
CLEAN_COLUMNS = [
    "record_id", "year", "month", "carrier_code", "origin", "destination", "service_class",
    "departures", "seats", "passengers", "distance_km", "filed_at",
]


def normalise_filings(raw: DataFrame) -> DataFrame:
    return raw.select(
        "record_id", "year", "month",
        norm_upper("carrier_code").alias("carrier_code"), norm_upper("origin").alias("origin"),
        norm_upper("destination").alias("destination"), norm_upper("service_class").alias("service_class"),
        "departures", "seats", "passengers", "distance_km", "filed_at",
    )


def latest_filings(norm: DataFrame) -> DataFrame:
    """Latest filing per key: greatest filed_at, then greatest record_id (repeats collapse)."""
    payload = F.struct("filed_at", "record_id", "departures", "seats", "passengers", "distance_km")
    return norm.groupBy(*FILING_KEY).agg(F.max(payload).alias("w")).select(*FILING_KEY, "w.*")


def validity_reason(df: DataFrame) -> DataFrame:
    reason = (
        F.when(~F.col("month").between(1, 12), "month out of range")
        .when(F.col("seats").isNull(), "seats missing")
        .when(F.col("seats") < 0, "negative seats")
        .when(F.col("passengers") < 0, "negative passengers")
        .when(F.col("passengers") > F.col("seats"), "passengers exceed seats")
    )
    return df.withColumn("reason", reason)


def traffic_clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): invalid latest filings are quarantined, never replaced by older ones."""
    flagged = validity_reason(latest_filings(normalise_filings(raw)))
    return (
        flagged.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS),
        flagged.filter(F.col("reason").isNotNull()),
    )


def monthly_load_factor(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("carrier_code", "year", "month").agg(
        F.sum("passengers").alias("passengers"), F.sum("seats").alias("seats"))
    return agg.withColumn("lf", F.when(F.col("seats") != 0, F.col("passengers") / F.col("seats")))


def annual_load_factor(monthly: DataFrame) -> DataFrame:
    agg = monthly.groupBy("carrier_code", "year").agg(
        F.count(F.lit(1)).alias("n_months"), F.sum("passengers").alias("passengers"),
        F.sum("seats").alias("seats"), F.stddev_samp("lf").alias("lf_std"),
    )
    return agg.select(
        "carrier_code", "year", "n_months", "passengers", "seats",
        F.when(F.col("seats") != 0, F.col("passengers") / F.col("seats")).alias("lf"), "lf_std",
    )


def distance_load_factor(clean: DataFrame) -> DataFrame:
    d = clean.filter(F.col("distance_km").isNotNull())
    agg = d.groupBy("carrier_code", "year").agg(
        F.sum(F.col("passengers") * F.col("distance_km")).alias("rpk"),
        F.sum(F.col("seats") * F.col("distance_km")).alias("ask"),
    )
    return agg.withColumn("lf", F.when(F.col("ask") != 0, F.col("rpk") / F.col("ask")))


def aligned_series(monthly: DataFrame, carrier_a: str, carrier_b: str, year: int,
                   months: Sequence[int] = tuple(range(1, 12))) -> DataFrame:
    """Months present for both carriers: lf_a, lf_b, pax_a, pax_b."""
    m = monthly.filter((F.col("year") == year) & F.col("month").isin(*months))
    a = m.filter(F.col("carrier_code") == carrier_a).select("month", F.col("lf").alias("lf_a"),
                                                           F.col("passengers").alias("pax_a"))
    b = m.filter(F.col("carrier_code") == carrier_b).select("month", F.col("lf").alias("lf_b"),
                                                           F.col("passengers").alias("pax_b"))
    return a.join(b, "month")


def monthly_states(aligned: DataFrame, lf_high: float = 0.85, pay_a: float = 0.70, pay_b: float = 0.75,
                   vol_high: float = 200_000, vol_mid: float = 100_000) -> DataFrame:
    """Five rule-based states per aligned month and their mean (overall intensity)."""
    a_hi, b_hi = F.col("lf_a") > lf_high, F.col("lf_b") > lf_high
    revenue = F.when(a_hi & b_hi, 3).when(a_hi | b_hi, 2).otherwise(1)
    first_cost = F.when(F.col("lf_b") < lf_high, 400).otherwise(600)
    second_cost = F.when(F.col("lf_a") < lf_high, 400).otherwise(700)
    geo = F.sqrt(F.col("pax_a").cast("double") * F.col("pax_b").cast("double"))
    # At most twelve rows (one per month), so an unpartitioned window is tiny.
    largest = F.max(geo).over(Window.partitionBy(F.lit(1)))
    intensity = F.when(largest > 0, geo / F.when(largest > 0, largest))
    out = aligned.select(
        "month", "lf_a", "lf_b", "pax_a", "pax_b",
        revenue.cast("int").alias("revenue_score"),
        F.when(first_cost >= second_cost, "first").otherwise("second").alias("disruption_state"),
        F.lit(2).alias("disruption_score"),
        intensity.alias("intensity"),
    )
    out = out.withColumn(
        "interline_score", F.when(F.col("intensity") > 0.7, 3).when(F.col("intensity") > 0.4, 2).otherwise(1)
    ).withColumn(
        "payment_score", F.when((F.col("lf_a") > pay_a) & (F.col("lf_b") > pay_b), 3).otherwise(1)
    ).withColumn(
        "workforce_score",
        F.when(F.col("pax_a") + F.col("pax_b") > vol_high, 3).when(F.col("pax_a") + F.col("pax_b") > vol_mid, 2)
        .otherwise(1),
    )
    scores = ["revenue_score", "disruption_score", "interline_score", "payment_score", "workforce_score"]
    out = out.withColumn("overall", sum(F.col(s) for s in scores) / 5.0)
    return out.select(
        "month", "lf_a", "lf_b", "pax_a", "pax_b", *[F.col(s).cast("int").alias(s) for s in scores[:1]],
        "disruption_state", F.col("disruption_score").cast("int"), "intensity",
        *[F.col(s).cast("int").alias(s) for s in scores[2:]], "overall",
    )


def peak_month(states: DataFrame) -> DataFrame:
    agg = states.agg(
        F.max(F.struct(F.col("overall"), (-F.col("month")).alias("neg_m"))).alias("hi"),
        F.min(F.struct(F.col("overall"), F.col("month"))).alias("lo"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") > 0)
    return agg.select(F.explode(F.array(
        F.struct(F.lit("peak").alias("which"), (-F.col("hi.neg_m")).cast("int").alias("month"),
                 F.col("hi.overall").alias("overall")),
        F.struct(F.lit("low").alias("which"), F.col("lo.month").cast("int").alias("month"),
                 F.col("lo.overall").alias("overall")),
    )).alias("r")).select("r.*")


def series_correlation(aligned: DataFrame) -> DataFrame:
    """Pearson r of passengers and of load factors; null under two months or a constant series."""
    return aligned.agg(
        F.count(F.lit(1)).alias("n_months"),
        F.corr(F.col("pax_a").cast("double"), F.col("pax_b").cast("double")).alias("r_pax"),
        F.corr("lf_a", "lf_b").alias("r_lf"),
    ).select(
        "n_months",
        F.when(F.col("n_months") >= 2, F.nanvl("r_pax", F.lit(None))).alias("r_pax"),
        F.when(F.col("n_months") >= 2, F.nanvl("r_lf", F.lit(None))).alias("r_lf"),
    )


def compensation_exposure(monthly: DataFrame, share: float = 0.05, low: float = 400.0,
                          high: float = 1000.0) -> DataFrame:
    par = F.col("passengers") * F.lit(share)
    return monthly.select(
        "carrier_code", "year", "month", par.alias("pax_at_risk"),
        (par * low / 1e6).alias("exposure_low_m"), (par * high / 1e6).alias("exposure_high_m"),
    )


def busiest_carriers(clean: DataFrame, year: int, k: int = 2) -> list[str]:
    """The k carriers with the most passengers in a year (ties to the smaller code): a top-k report."""
    rows = (
        clean.filter(F.col("year") == year).groupBy("carrier_code").agg(F.sum("passengers").alias("p"))
        .orderBy(F.desc("p"), "carrier_code").limit(k).collect()
    )
    return [r[0] for r in rows]
