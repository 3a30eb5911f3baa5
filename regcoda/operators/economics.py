"""Ticket, account and flight economics: fares, proration, clearing, ratios, delays and slots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regcoda.functions.cols import norm_upper

#: Ratio KPIs of a party and year: the items that they need, and the KPI from the items' sums.
ACCOUNT_RATIOS = {
    "charge_per_movement": (["landing_fees", "movements"], lambda fees, n: ratio(fees, n)),
    "charge_per_passenger": (["service_charge_costs", "passengers"], lambda costs, n: ratio(costs, n)),
    "regulated_charge_per_passenger": (["capital_return", "depreciation", "operating_expense", "other_revenue", "passengers"],
                                       lambda capital, depreciation, expense, other, n: ratio(capital + depreciation + expense - other, n)),
    "dispute_rate": (["disputed_transactions", "transactions"], lambda disputed, n: ratio(disputed, n)),
    "chargeback_cost": (["disputed_transactions", "transactions", "passenger_revenue"], lambda disputed, n, revenue: ratio(disputed, n) * revenue),
    "handling_cost_per_turn": (["handling_passenger_fees", "handling_bag_fees", "turns"], lambda people, bags, n: ratio(people + bags, n)),
    "crew_cost_per_hour": (["crew_salaries", "crew_allowances", "crew_training", "block_hours"],
                           lambda salaries, allowances, training, n: ratio(salaries + allowances + training, n)),
}
#: The same of a carrier whose traffic is known too, as passenger and seat kilometres.
TRAFFIC_RATIOS = {
    "yield": (["passenger_revenue", "passenger_km"], lambda revenue, flown: ratio(revenue, flown)),
    "unit_revenue": (["passenger_revenue", "seat_km"], lambda revenue, offered: ratio(revenue, offered)),
    "unit_cost": (["operating_expense", "seat_km"], lambda expense, offered: ratio(expense, offered)),
    "break_even_load_factor": (["operating_expense", "seat_km", "passenger_revenue", "passenger_km"],
                               lambda expense, offered, revenue, flown: ratio(ratio(expense, offered), ratio(revenue, flown))),
}


def ratio(above: Column, below: Column) -> Column:
    """The quotient, null where the divisor is zero."""
    return F.when(below != 0, above / below)


def fare_dispersion(tickets: DataFrame, *by: Column) -> DataFrame:
    """Tickets, mean fare and Gini coefficient of the fares per route and direction, and per further named columns.

    Equal fares are counted first.  Fares are whole currency units, so the
    window over a route holds its different prices, not its tickets.
    """
    sold = tickets.where("fare >= 0").select(*by, norm_upper("origin").alias("origin"), norm_upper("destination").alias("destination"), "fare")
    route = sold.columns[:-1]
    prices = sold.groupBy(*route, F.col("fare").cast("decimal(38,0)").alias("fare")).agg(
        F.count(F.lit(1)).alias("k"))
    up_to = Window.partitionBy(*route).orderBy("fare").rowsBetween(Window.unboundedPreceding, 0)
    sums = prices.withColumn("upto", F.sum("k").over(up_to)).groupBy(*route).agg(
        F.sum("k").alias("n_tickets"), F.sum(F.col("fare") * F.col("k")).alias("total"),
        F.sum((F.col("fare") * F.col("k")).cast("double") * (2 * F.col("upto") - F.col("k"))).alias("weighted"))
    total = F.col("total").cast("double")
    # The weighted sum less n times the total is half the sum of all differences between two tickets.
    return sums.select(
        *route, "n_tickets", (total / F.col("n_tickets")).alias("mean_fare"),
        F.when(total > 0, F.greatest(F.lit(0.0), F.col("weighted") / (F.col("n_tickets") * total) - 1)).alias("gini"))


def proration_reason(fare: str = "fare", sectors: str = "sectors") -> Column:
    """Why a ticket's fare can't be split by distance; null if it can."""
    unusable = lambda s: s.isNull() | s["distance_km"].isNull() | (s["distance_km"] <= 0)
    return (F.when(F.col(fare).isNull(), "no fare")
            .when(F.col(sectors).isNull() | (F.size(sectors) == 0), "no sectors")
            .when(F.exists(sectors, unusable), "sector without a distance"))


def proration_shares(tickets: DataFrame) -> DataFrame:
    """Share and amount of every flown sector in its ticket's fare, by distance; needs no shuffle."""
    km = F.aggregate("sectors", F.lit(0).cast("long"), lambda a, s: a + s["distance_km"])
    rows = tickets.where(proration_reason().isNull()).select(
        "ticket_id", "sold_at", norm_upper("seller_code").alias("seller_code"), "fare", km.alias("km"), F.posexplode("sectors"))
    share = F.col("col.distance_km") / F.col("km")
    return rows.select(
        "ticket_id", (F.col("pos") + 1).alias("sector_no"), "seller_code",
        norm_upper("col.carrier_code").alias("carrier_code"), share.alias("share"),
        (share * F.col("fare") * F.coalesce("col.factor", F.lit(1.0))).alias("amount"), "sold_at")


def interline_balances(shares: DataFrame) -> DataFrame:
    """What each pair of carriers owes each other per month (UTC) for sectors flown on the other's tickets."""
    sold = F.to_utc_timestamp("sold_at", F.current_timezone())
    seller, carrier = F.col("seller_code"), F.col("carrier_code")
    owed = lambda debtor: F.sum(F.when(seller == debtor, F.col("amount")).otherwise(0.0))
    pairs = shares.where(seller != carrier).select(
        F.date_format(sold, "yyyy-MM").alias("month"), F.least(seller, carrier).alias("carrier_a"),
        F.greatest(seller, carrier).alias("carrier_b"), "seller_code", "amount")
    return pairs.groupBy("month", "carrier_a", "carrier_b").agg(
        F.count(F.lit(1)).alias("n_sectors"), owed(F.col("carrier_a")).alias("a_owes_b"),
        owed(F.col("carrier_b")).alias("b_owes_a")).withColumn("net", F.col("a_owes_b") - F.col("b_owes_a"))


def report_version() -> Column:
    """What is kept of a flight report, in the order that tells which one counts; codes trimmed and upper-cased."""
    codes = ["carrier_code", "origin", "jurisdiction"]
    kept = ["distance_km", "passengers", "target_start_at", "off_block_at", "due_at", "arrived_at"]
    return F.struct("reported_at", "report_id", *[norm_upper(c).alias(c) for c in codes], *kept)


def latest_reports(reports: DataFrame) -> DataFrame:
    """The report that counts for each flight: the latest, ties to the greater report_id."""
    return reports.groupBy("flight_id").agg(F.max(report_version()).alias("r")).select("flight_id", "r.*")


def _delays(latest: DataFrame) -> DataFrame:
    """Add delay_min, per_passenger and liability to the counting reports."""
    late = F.expr("(unix_micros(arrived_at) - unix_micros(due_at)) div 60000000")
    minutes = F.when(F.col("arrived_at").isNotNull(), F.greatest(F.lit(0), late)).cast("long")
    rows = latest.withColumn("delay_min", minutes)
    owed = F.coalesce(*[F.when(F.col("jurisdiction") == name, amount) for name, amount in rulebooks().items()], F.lit(0))
    return rows.withColumn("per_passenger", owed.cast("int")).withColumn("liability", F.col("per_passenger") * F.col("passengers"))


def rulebooks() -> dict[str, Column]:
    """Compensation per passenger by jurisdiction, from delay_min and distance_km; null where none is owed."""
    km, minutes = F.col("distance_km"), F.col("delay_min")
    return {
        "EU": F.when(minutes >= 180, F.when(km < 1500, 250).when(km <= 3500, 400).otherwise(600)),
        "CA": F.when(minutes >= 540, 1000).when(minutes >= 360, 700).when(minutes >= 180, 400),
        "US": F.lit(None).cast("int"),
    }


def delay_compensation(latest: DataFrame) -> DataFrame:
    """Delay in whole minutes, compensation per passenger and liability of every flight."""
    return _delays(latest).select("flight_id", "carrier_code", "jurisdiction", "delay_min", "per_passenger", "liability")


def rulebook_comparison(latest: DataFrame) -> DataFrame:
    """What each carrier's flights of a jurisdiction would cost under every rulebook; amounts aren't converted."""
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rulebook"), F.coalesce(amount, F.lit(0)).alias("owed"))
                                for name, amount in rulebooks().items()]))
    rows = _delays(latest).select("carrier_code", "jurisdiction", "passengers", rules.alias("r")).select("*", "r.*")
    return rows.groupBy("carrier_code", "jurisdiction", "rulebook").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("owed") > 0).alias("n_paid"), F.sum(F.col("owed") * F.col("passengers")).alias("liability"))


def delay_liability(latest: DataFrame) -> DataFrame:
    """Flights, paid flights and liability per carrier, jurisdiction and month (UTC) in which the flight was due."""
    due = F.date_format(F.to_utc_timestamp("due_at", F.current_timezone()), "yyyy-MM")
    return _delays(latest).groupBy("carrier_code", "jurisdiction", due.alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("per_passenger") > 0).alias("n_paid"), F.sum("liability").alias("liability"))


def slot_deviation(latest: DataFrame) -> DataFrame:
    """Minutes between the start-up time an airport set and the actual one, per airport and carrier."""
    early = F.unix_micros("target_start_at") - F.unix_micros("off_block_at")
    rows = latest.where("target_start_at is not null").select("origin", "carrier_code", early.alias("early"))
    minutes = F.abs("early") / 60e6
    return rows.groupBy("origin", "carrier_code").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(minutes).alias("mean_deviation"), F.max(minutes).alias("max_deviation"),
        F.avg(F.when(F.col("early") > 0, 1.0).otherwise(0.0)).alias("share_early"))


def current_entries(entries: DataFrame) -> DataFrame:
    """Account entries that no other entry replaces, each once."""
    replaced = entries.where("replaces_id is not null").select(F.col("replaces_id").alias("entry_id")).distinct()
    return entries.dropDuplicates(["entry_id"]).join(replaced, "entry_id", "left_anti")


def _monthly_items(entries: DataFrame) -> DataFrame:
    """party_code, year, month, item and amount of the current entries, codes trimmed and upper-cased."""
    return current_entries(entries).where("amount is not null").select(
        norm_upper("party_code").alias("party_code"), "year", "month", F.trim("item").alias("item"), F.col("amount").cast("double").alias("amount"))


def _ratios(items: DataFrame, ratios: dict) -> DataFrame:
    """party_code, year, kpi and value from monthly items.

    Only months that have all of a KPI's items count for it, so an item that is
    missing in a filing doesn't distort it.
    """
    names = sorted({i for needed, _ in ratios.values() for i in needed})
    monthly = items.where(F.col("item").isin(names)).groupBy("party_code", "year", "month").agg(
        *[F.sum(F.when(F.col("item") == i, F.col("amount"))).alias(i) for i in names])
    sums = []
    for kpi, (needed, _) in ratios.items():
        complete = reduce(Column.__and__, [F.col(i).isNotNull() for i in needed])
        sums += [F.sum(F.when(complete, F.col(i))).alias(f"{kpi}:{i}") for i in needed]
    values = [rule(*[F.col(f"{kpi}:{i}") for i in needed]).alias(kpi) for kpi, (needed, rule) in ratios.items()]
    yearly = monthly.groupBy("party_code", "year").agg(*sums).select("party_code", "year", *values)
    return yearly.unpivot(["party_code", "year"], list(ratios), "kpi", "value").where("value is not null")


def account_ratios(entries: DataFrame) -> DataFrame:
    """party_code, year, kpi and value of every ratio whose items the party booked; zero below the line gives none."""
    return _ratios(_monthly_items(entries), ACCOUNT_RATIOS)


def declared_kpis(entries: DataFrame, filings: DataFrame, tickets: DataFrame, latest: DataFrame) -> DataFrame:
    """party_code, year, kpi and value of all ratio KPIs of carriers and airports.

    From accounts and clean traffic filings: the account ratios, yield, unit
    revenue, unit cost and break-even load factor, over the months that both
    cover.  From tickets, by the year of sale: ``fare_gini`` (mean over the
    carrier's routes, weighted by tickets) and ``own_fare_share`` (what it keeps
    of the fares it sold after proration).  From flights, by the year they were
    due: ``delay_cost_per_passenger``.
    """
    km = lambda people: F.sum(F.col(people) * F.col("distance_km")).alias(f"{people}_km")
    traffic = filings.where("distance_km is not null").groupBy(F.col("carrier_code").alias("party_code"), "year", "month").agg(km("passengers"), km("seats"))
    traffic = traffic.withColumnsRenamed({"passengers_km": "passenger_km", "seats_km": "seat_km"}).unpivot(
        ["party_code", "year", "month"], ["passenger_km", "seat_km"], "item", "amount")
    booked = _ratios(_monthly_items(entries).unionByName(traffic), ACCOUNT_RATIOS | TRAFFIC_RATIOS)

    in_utc = lambda at: F.year(F.to_utc_timestamp(at, F.current_timezone())).alias("year")
    kpi = lambda df, party, name, value: df.groupBy(F.col(party).alias("party_code"), "year").agg(value.alias("value")).where("value is not null").select(
        "party_code", "year", F.lit(name).alias("kpi"), "value")
    fares = fare_dispersion(tickets, norm_upper("seller_code").alias("seller_code"), in_utc("sold_at")).where("gini is not null")
    shares = proration_shares(tickets).select("seller_code", "carrier_code", "amount", in_utc("sold_at"))
    kept = F.sum(F.when(F.col("carrier_code") == F.col("seller_code"), F.col("amount")).otherwise(0.0))
    delays = _delays(latest).select("carrier_code", in_utc("due_at"), "liability", "passengers")
    return (booked.unionByName(kpi(fares, "seller_code", "fare_gini", ratio(F.sum(F.col("gini") * F.col("n_tickets")), F.sum("n_tickets"))))
            .unionByName(kpi(shares, "seller_code", "own_fare_share", ratio(kept, F.sum("amount"))))
            .unionByName(kpi(delays, "carrier_code", "delay_cost_per_passenger", ratio(F.sum("liability"), F.sum("passengers")))))
