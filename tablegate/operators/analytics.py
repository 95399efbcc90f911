"""Operational analytics over flights, bookings and loyalty members.

Every operator reduces the large side before it joins: bookings are summed per
flight (or per flight and customer) with a partial aggregation, so hot keys such
as a corporate account are combined map-side and joins see one row per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions.columns import div0null, money, pct, ratio, ts_lit


def _as_datetime(value) -> _dt.datetime:
    if value is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def first_flight_rows(flights: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``flight_id``: the row with the earliest scheduled departure.

    Ties on departure go to the earliest ``load_date``; rows still tied are
    identical.  ``min`` over a struct compares its fields in order, so this is a
    single hash-partitioned aggregation with a map-side partial step.
    """
    ordered = F.min(F.struct(*dict.fromkeys(["scheduled_departure", "load_date", *columns]))).alias("_first")
    return flights.groupBy("flight_id").agg(ordered).select("flight_id", *[F.col(f"_first.{c}").alias(c) for c in columns])


def status_by_hub(flights: DataFrame, as_of=None, days: int = 90, exclude_cancelled: bool = False) -> DataFrame:
    """Status counts and delay rate per departure airport over a trailing period.

    The period covers ``[as_of - days, as_of]`` on ``scheduled_departure``, both
    ends included; ``as_of`` is now by default.  Every row counts, repeated ones too.
    ``exclude_cancelled`` relates delays to the flights that were not cancelled.
    """
    end = _as_datetime(as_of)
    start = end - _dt.timedelta(days=days)
    in_period = flights.where(F.col("scheduled_departure").between(ts_lit(start), ts_lit(end)))
    status = F.col("status")
    base = F.col("total_flights") - F.col("cancelled") if exclude_cancelled else F.col("total_flights")
    return (
        in_period.groupBy("departure_airport")
        .agg(
            F.count_if(status == "ON_TIME").alias("on_time"),
            F.count_if(status == "DELAYED").alias("delayed"),
            F.count_if(status == "CANCELLED").alias("cancelled"),
            F.count(F.lit(1)).alias("total_flights"),
        )
        .withColumn("delay_rate_pct", pct("delayed", base))
    )


def worst_delay_routes(flights: DataFrame, k: int = 10, min_delayed: int = 10) -> DataFrame:
    """The ``k`` airport pairs with the highest mean delay among delayed flights.

    Pairs need at least ``min_delayed`` delayed rows; ties are broken by the
    airports.  ``orderBy().limit()`` plans as a top-k, so only ``k`` rows per
    partition travel to the final step.
    """
    by_route = (
        flights.where(F.col("status") == "DELAYED")
        .groupBy("departure_airport", "arrival_airport")
        .agg(F.count(F.lit(1)).alias("delayed_flights"), F.avg("delay_minutes").alias("avg_delay_minutes"))
        .where(F.col("delayed_flights") >= min_delayed)
    )
    order = [
        F.col("avg_delay_minutes").desc_nulls_last(),
        F.col("departure_airport").asc_nulls_first(),
        F.col("arrival_airport").asc_nulls_first(),
    ]
    top = by_route.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "departure_airport",
        "arrival_airport",
        "delayed_flights",
        "avg_delay_minutes",
    )


def load_factor(flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Mean per-flight load factor and ticket revenue per seat by aircraft and route.

    A flight id counts once (its earliest row).  Revenue is summed per flight
    before the join, so the number of bookings never weights the load factor.
    A zero or missing capacity gives load factor 0; it is not capped at 1.
    """
    kept = first_flight_rows(
        flights, ["aircraft_type", "departure_airport", "arrival_airport", "passengers_boarded", "capacity"]
    )
    revenue = reservations.groupBy("flight_id").agg(F.sum("ticket_price").alias("revenue"))
    per_flight = kept.join(revenue, "flight_id", "left").select(
        "aircraft_type",
        "departure_airport",
        "arrival_airport",
        "capacity",
        div0null("passengers_boarded", "capacity").alias("load_factor"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")).alias("revenue"),
    )
    grouped = per_flight.groupBy("aircraft_type", "departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("load_factor").alias("avg_load_factor"),
        money(F.sum("revenue")).alias("total_revenue"),
        F.sum("capacity").alias("_seats"),
    )
    return grouped.select(
        "aircraft_type",
        "departure_airport",
        "arrival_airport",
        "flights",
        "avg_load_factor",
        "total_revenue",
        ratio("total_revenue", "_seats").alias("revenue_per_seat"),
    )


def loyalty_engagement(members: DataFrame, reservations: DataFrame, as_of, months: int = 6, start=None) -> DataFrame:
    """Members per tier with at least one booking in the period, each counted once.

    Booking customers are reduced to distinct ids before the join, so a customer
    with millions of bookings is one row by the time it meets the members table.
    """
    end = _as_datetime(as_of)
    begin = _as_datetime(start) if start is not None else _months_before(end, months)
    engaged = (
        reservations.where(F.col("booking_date").between(ts_lit(begin), ts_lit(end)))
        .select("customer_id")
        .distinct()
        .withColumn("_engaged", F.lit(True))
    )
    flagged = members.select("customer_id", "tier").join(engaged, "customer_id", "left")
    return (
        flagged.groupBy("tier")
        .agg(F.count(F.lit(1)).alias("tier_members"), F.count_if(F.col("_engaged")).alias("engaged_members"))
        .withColumn("engaged_pct", pct("engaged_members", "tier_members"))
    )


def _months_before(moment: _dt.datetime, months: int) -> _dt.datetime:
    month_index = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(month_index, 12)
    day = min(moment.day, [31, 29 if year % 4 == 0 and (year % 100 != 0 or year % 400 == 0) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month])
    return moment.replace(year=year, month=month + 1, day=day)


def punctual(moment: str, grace_seconds: int = 900) -> Column:
    """Whether the ``departure`` or ``arrival`` was no more than ``grace_seconds`` after schedule; early is on time.

    The comparison is on microseconds, so 900 s is on time and 900.5 s late.
    """
    return F.col(f"actual_{moment}") <= F.col(f"scheduled_{moment}") + F.make_dt_interval(secs=F.lit(grace_seconds))


def on_time_performance(flights: DataFrame, by: str = "departure_airport", grace_seconds: int = 900,
                        moment: str = "departure") -> DataFrame:
    """Share of flights that left (or, by ``moment``, arrived) on time, from timestamps.

    Cancelled rows and rows missing either time are skipped.
    """
    on_time = punctual(moment, grace_seconds)
    flown = flights.where(~F.col("status").eqNullSafe("CANCELLED") & on_time.isNotNull())
    return (
        flown.groupBy(by)
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(on_time).alias("on_time"))
        .withColumn("on_time_pct", pct("on_time", "flights"))
    )


def ancillary_yield(reservations: DataFrame, by: str = "cabin_class") -> DataFrame:
    """Ancillary revenue per booking and as a share of total revenue per group.

    Sums stay exact decimals; only the two ratios are doubles.
    """
    grouped = reservations.groupBy(by).agg(
        F.count(F.lit(1)).alias("bookings"),
        money(F.sum("ticket_price")).alias("ticket_revenue"),
        money(F.sum("ancillary_revenue")).alias("ancillary_revenue"),
    )
    total = F.col("ticket_revenue") + F.col("ancillary_revenue")
    return grouped.select(
        by,
        "bookings",
        "ticket_revenue",
        "ancillary_revenue",
        ratio("ancillary_revenue", "bookings").alias("ancillary_per_booking"),
        ratio("ancillary_revenue", total).alias("ancillary_share"),
    )


def hub_loyalty_revenue(flights: DataFrame, reservations: DataFrame, members: DataFrame) -> DataFrame:
    """Booking revenue from members and non-members per departure airport and tier.

    Plan: bookings are summed per (flight, customer), joined to one row per flight,
    summed again per (airport, customer) -- at most airports x customers rows --
    and only then joined to members.  A customer holding a large share of all
    bookings is therefore combined map-side twice before any join sees it.
    """
    amount = F.coalesce(F.col("ticket_price"), F.lit(0)) + F.coalesce(F.col("ancillary_revenue"), F.lit(0))
    per_flight_customer = reservations.groupBy("flight_id", "customer_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum(amount).alias("revenue")
    )
    airports = first_flight_rows(flights, ["departure_airport"])
    per_airport_customer = (
        per_flight_customer.join(airports, "flight_id", "left")
        .groupBy("departure_airport", "customer_id")
        .agg(F.sum("bookings").alias("bookings"), F.sum("revenue").alias("revenue"))
    )
    tiers = members.select("customer_id", "tier", F.lit(True).alias("_member"))
    with_tier = per_airport_customer.join(tiers, "customer_id", "left").withColumn(
        "tier", F.when(F.col("_member").isNull(), F.lit("NON_MEMBER")).otherwise(F.col("tier"))
    )
    return with_tier.groupBy("departure_airport", "tier").agg(
        F.sum("bookings").alias("bookings"),
        F.count("customer_id").alias("customers"),
        money(F.sum("revenue")).alias("revenue"),
    )


def airport_scorecard(flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Delay rate of flown flights, punctuality, load factor and ancillary yield per departure airport.

    A flight counts once, by its earliest scheduled departure.  Bookings are summed per flight before they are joined, so
    they never change the flight measures.
    """
    measured = ["scheduled_arrival", "actual_departure", "actual_arrival", "departure_airport", "status", "passengers_boarded", "capacity"]
    kept = first_flight_rows(flights, ["scheduled_departure", *measured])
    booked = reservations.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_bookings"), F.sum("ancillary_revenue").alias("_ancillary"))
    flown = ~F.col("status").eqNullSafe("CANCELLED")
    return (
        kept.join(booked, "flight_id", "left")
        .groupBy("departure_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(flown).alias("flown"),
            F.count_if(F.col("status") == "DELAYED").alias("_delayed"),
            F.count_if(flown & punctual("departure")).alias("_left"),
            F.count_if(flown & punctual("arrival")).alias("_arrived"),
            F.avg(div0null("passengers_boarded", "capacity")).alias("avg_load_factor"),
            F.coalesce(F.sum("_bookings"), F.lit(0)).alias("bookings"),
            F.sum("_ancillary").alias("_ancillary"),
        )
        .select(
            "departure_airport", "flights", "flown",
            pct("_delayed", "flown").alias("delay_rate_pct"),
            pct("_left", "flown").alias("departure_otp_pct"),
            pct("_arrived", "flown").alias("arrival_otp_pct"),
            "avg_load_factor", "bookings",
            ratio("_ancillary", "bookings").alias("ancillary_per_booking"),
        )
    )


def disruption_impact(flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Flights, delay minutes, bookings, customers and revenue hit by delays and cancellations, per airport and cause.

    Repeated booking rows count once; only those of disrupted flights are compared.
    """
    reason = F.upper(F.trim("delay_reason"))
    cause = F.when(F.col("status") == "CANCELLED", F.lit("CANCELLATION")).otherwise(F.coalesce(F.when(reason != "", reason), F.lit("UNKNOWN")))
    disrupted = first_flight_rows(flights, ["departure_airport", "status", "delay_reason", "delay_minutes"]).where(F.col("status").isin("DELAYED", "CANCELLED"))
    disrupted = disrupted.select("flight_id", "departure_airport", cause.alias("cause"), "delay_minutes")
    by = ["departure_airport", "cause"]
    hit = disrupted.groupBy(*by).agg(F.count(F.lit(1)).alias("flights"), F.coalesce(F.sum("delay_minutes"), F.lit(0)).cast("bigint").alias("delay_minutes"))
    bookings = reservations.join(disrupted.select("flight_id", *by), "flight_id").distinct()
    booked = bookings.groupBy(*by).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("ticket_price") + F.col("ancillary_revenue")).cast("decimal(38,2)").alias("revenue"),
    )
    return hit.join(booked, by, "left").select(
        *by, "flights", "delay_minutes", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("bookings", "customers")),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
