"""Registered analytics jobs over an airline feed folder, with their reference SQL.

Each job takes ``(spark, folder)``, reads the tables it needs and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators import analytics as ops
from tablegate.sources.tables import read_table

AS_OF = "2026-06-01 00:00:00"


def status_by_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Status counts per departure airport over the 90 days up to 2026-06-01."""
    return ops.status_by_hub(read_table(spark, folder, "flights"), AS_OF, days=90)


STATUS_BY_HUB_SQL = """
SELECT departure_airport,
       count(CASE WHEN status = 'ON_TIME' THEN 1 END)::BIGINT AS on_time,
       count(CASE WHEN status = 'DELAYED' THEN 1 END)::BIGINT AS delayed,
       count(CASE WHEN status = 'CANCELLED' THEN 1 END)::BIGINT AS cancelled,
       count(*)::BIGINT AS total_flights,
       100.0::DOUBLE * count(CASE WHEN status = 'DELAYED' THEN 1 END) / count(*) AS delay_rate_pct
FROM flights
WHERE scheduled_departure BETWEEN TIMESTAMP '2026-03-03 00:00:00' AND TIMESTAMP '2026-06-01 00:00:00'
GROUP BY departure_airport
"""


def worst_delay_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten airport pairs by mean delay among pairs with at least ten delayed flights."""
    return ops.worst_delay_routes(read_table(spark, folder, "flights"), k=10, min_delayed=10)


WORST_DELAY_ROUTES_SQL = """
SELECT (row_number() OVER (ORDER BY avg_delay_minutes DESC NULLS LAST, departure_airport NULLS FIRST,
                                     arrival_airport NULLS FIRST))::INTEGER AS rank,
       departure_airport, arrival_airport, delayed_flights, avg_delay_minutes
FROM (SELECT departure_airport, arrival_airport, count(*)::BIGINT AS delayed_flights,
             avg(delay_minutes)::DOUBLE AS avg_delay_minutes
      FROM flights WHERE status = 'DELAYED'
      GROUP BY departure_airport, arrival_airport
      HAVING count(*) >= 10)
QUALIFY rank <= 10
"""


def load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Mean load factor and revenue per seat by aircraft type and route."""
    return ops.load_factor(read_table(spark, folder, "flights"), read_table(spark, folder, "reservations"))


LOAD_FACTOR_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY scheduled_departure, load_date) AS rn FROM flights)
  WHERE rn = 1),
rev AS (SELECT flight_id, sum(ticket_price) AS revenue FROM reservations GROUP BY flight_id),
per_flight AS (
  SELECT k.aircraft_type, k.departure_airport, k.arrival_airport, k.capacity,
         CASE WHEN coalesce(k.capacity, 0) = 0 THEN 0.0::DOUBLE
              ELSE k.passengers_boarded::DOUBLE / k.capacity::DOUBLE END AS lf,
         coalesce(r.revenue, 0) AS revenue
  FROM kept k LEFT JOIN rev r USING (flight_id))
SELECT aircraft_type, departure_airport, arrival_airport, count(*)::BIGINT AS flights,
       avg(lf)::DOUBLE AS avg_load_factor, sum(revenue)::DECIMAL(38,2) AS total_revenue,
       CASE WHEN sum(capacity) <> 0 THEN sum(revenue)::DOUBLE / sum(capacity)::DOUBLE END AS revenue_per_seat
FROM per_flight GROUP BY aircraft_type, departure_airport, arrival_airport
"""


def loyalty_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Members per tier with a booking from 2025-12-01 to 2026-06-01."""
    return ops.loyalty_engagement(
        read_table(spark, folder, "members"), read_table(spark, folder, "reservations"), AS_OF, months=6
    )


LOYALTY_ENGAGEMENT_SQL = """
WITH engaged AS (
  SELECT DISTINCT customer_id FROM reservations
  WHERE booking_date BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2026-06-01 00:00:00')
SELECT m.tier, count(*)::BIGINT AS tier_members, count(e.customer_id)::BIGINT AS engaged_members,
       100.0::DOUBLE * count(e.customer_id) / count(*) AS engaged_pct
FROM members m LEFT JOIN engaged e ON m.customer_id = e.customer_id
GROUP BY m.tier
"""


def on_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of flights per departure airport leaving within 15 minutes, from timestamps."""
    return ops.on_time_performance(read_table(spark, folder, "flights"))


ON_TIME_PERFORMANCE_SQL = """
SELECT departure_airport, count(*)::BIGINT AS flights,
       count(CASE WHEN actual_departure <= scheduled_departure + INTERVAL 900 SECOND THEN 1 END)::BIGINT AS on_time,
       100.0::DOUBLE * count(CASE WHEN actual_departure <= scheduled_departure + INTERVAL 900 SECOND THEN 1 END)
         / count(*) AS on_time_pct
FROM flights
WHERE (status IS NULL OR status <> 'CANCELLED')
  AND scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL
GROUP BY departure_airport
"""


def ancillary_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Ancillary revenue per booking and share of revenue per cabin class."""
    return ops.ancillary_yield(read_table(spark, folder, "reservations"))


ANCILLARY_YIELD_SQL = """
SELECT cabin_class, count(*)::BIGINT AS bookings,
       sum(ticket_price)::DECIMAL(38,2) AS ticket_revenue,
       sum(ancillary_revenue)::DECIMAL(38,2) AS ancillary_revenue,
       sum(ancillary_revenue)::DOUBLE / count(*)::DOUBLE AS ancillary_per_booking,
       CASE WHEN sum(ticket_price) + sum(ancillary_revenue) <> 0
            THEN sum(ancillary_revenue)::DOUBLE / (sum(ticket_price) + sum(ancillary_revenue))::DOUBLE END
         AS ancillary_share
FROM reservations GROUP BY cabin_class
"""


def hub_loyalty_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Booking revenue per departure airport and member tier (non-members as NON_MEMBER)."""
    return ops.hub_loyalty_revenue(
        read_table(spark, folder, "flights"),
        read_table(spark, folder, "reservations"),
        read_table(spark, folder, "members"),
    )


HUB_LOYALTY_REVENUE_SQL = """
WITH first_row AS (
  SELECT flight_id, departure_airport FROM (
    SELECT flight_id, departure_airport,
           row_number() OVER (PARTITION BY flight_id ORDER BY scheduled_departure, load_date) AS rn
    FROM flights) WHERE rn = 1)
SELECT f.departure_airport,
       CASE WHEN m.customer_id IS NULL THEN 'NON_MEMBER' ELSE m.tier END AS tier,
       count(*)::BIGINT AS bookings, count(DISTINCT r.customer_id)::BIGINT AS customers,
       sum(coalesce(r.ticket_price, 0) + coalesce(r.ancillary_revenue, 0))::DECIMAL(38,2) AS revenue
FROM reservations r
LEFT JOIN first_row f ON r.flight_id = f.flight_id
LEFT JOIN members m ON r.customer_id = m.customer_id
GROUP BY 1, 2
"""


def on_time_performance_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of flights per arrival airport arriving within 15 minutes of schedule, from timestamps."""
    return ops.on_time_performance(read_table(spark, folder, "flights"), by="arrival_airport", moment="arrival")


ON_TIME_PERFORMANCE_BY_ARRIVAL_SQL = """
SELECT arrival_airport, count(*)::BIGINT AS flights,
       count(CASE WHEN actual_arrival - scheduled_arrival <= INTERVAL 900 SECOND THEN 1 END)::BIGINT AS on_time,
       100.0::DOUBLE * count(CASE WHEN actual_arrival - scheduled_arrival <= INTERVAL 900 SECOND THEN 1 END) / count(*)
         AS on_time_pct
FROM flights WHERE status IS DISTINCT FROM 'CANCELLED' GROUP BY arrival_airport
"""


def flight_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """One scorecard per departure airport over flights and their bookings."""
    return ops.airport_scorecard(read_table(spark, folder, "flights"), read_table(spark, folder, "reservations"))


FLIGHT_ANALYTICS_SQL = """
WITH kept AS (
  SELECT *, status IS DISTINCT FROM 'CANCELLED' AS flown FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY scheduled_departure, load_date) = 1),
measures AS (
  SELECT departure_airport, count(*)::BIGINT AS flights, count(*) FILTER (flown)::BIGINT AS flown,
         count(*) FILTER (status = 'DELAYED') AS delayed,
         count(*) FILTER (flown AND actual_departure <= scheduled_departure + INTERVAL 900 SECOND) AS departed,
         count(*) FILTER (flown AND actual_arrival <= scheduled_arrival + INTERVAL 900 SECOND) AS arrived,
         avg(CASE WHEN capacity = 0 THEN 0 ELSE passengers_boarded::DOUBLE / capacity END) AS load
  FROM kept GROUP BY departure_airport),
booked AS (
  SELECT k.departure_airport, count(*)::BIGINT AS bookings, sum(r.ancillary_revenue)::DOUBLE AS ancillary
  FROM reservations r JOIN kept k ON r.flight_id = k.flight_id GROUP BY k.departure_airport)
SELECT m.departure_airport, flights, flown,
       CASE WHEN flown > 0 THEN 100.0::DOUBLE * delayed / flown END AS delay_rate_pct,
       CASE WHEN flown > 0 THEN 100.0::DOUBLE * departed / flown END AS departure_otp_pct,
       CASE WHEN flown > 0 THEN 100.0::DOUBLE * arrived / flown END AS arrival_otp_pct,
       load AS avg_load_factor, coalesce(bookings, 0)::BIGINT AS bookings, ancillary / bookings AS ancillary_per_booking
FROM measures m LEFT JOIN booked b ON m.departure_airport IS NOT DISTINCT FROM b.departure_airport
"""


def disruption_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What delays and cancellations cost each departure airport, by cause."""
    return ops.disruption_impact(read_table(spark, folder, "flights"), read_table(spark, folder, "reservations"))


DISRUPTION_IMPACT_SQL = """
WITH kept AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY scheduled_departure, load_date) = 1),
hit AS (SELECT flight_id, departure_airport, coalesce(delay_minutes, 0) AS minutes,
               CASE WHEN status = 'CANCELLED' THEN 'CANCELLATION' ELSE coalesce(nullif(upper(trim(delay_reason)), ''), 'UNKNOWN') END AS cause
        FROM kept WHERE status IN ('DELAYED', 'CANCELLED')),
booked AS (SELECT departure_airport, cause, count(*) AS bookings, count(DISTINCT customer_id) AS customers, sum(ticket_price + ancillary_revenue) AS revenue
           FROM (SELECT DISTINCT * FROM reservations) JOIN hit USING (flight_id) GROUP BY ALL)
SELECT departure_airport, cause, count(*) AS flights, sum(minutes)::BIGINT AS delay_minutes, coalesce(any_value(bookings), 0) AS bookings,
       coalesce(any_value(customers), 0) AS customers, coalesce(any_value(revenue), 0)::DECIMAL(38,2) AS revenue
FROM hit LEFT JOIN booked USING (departure_airport, cause) GROUP BY ALL
"""
