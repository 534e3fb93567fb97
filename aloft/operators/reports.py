"""Operational reports over typed flight records.

Every report is a grouped aggregate with map-side partial aggregation, so a
hot group (one hub airport or carrier holding a large share of all rows) is
pre-combined inside each task and only one partial row per group and task
crosses the shuffle. Small reference tables are joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aloft.functions.clocks import flight_date, hhmm_minutes
from aloft.functions.codes import clean_tail, flag_is_one, flag_not_one, norm_code
from aloft.operators.ordered import with_segment_start, with_successor


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _arrived():
    return flag_not_one("cancelled") & flag_not_one("diverted") & F.col("arr_delay").isNotNull()


def _departed():
    return flag_not_one("cancelled")


def _hour_of(c: str = "crs_dep_time") -> F.Column:
    """Scheduled hour ``t div 100`` with 24 read as 0."""
    h = F.floor(F.col(c) / 100).cast("int")
    return F.when(h == 24, F.lit(0)).otherwise(h)


def on_time_performance(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """On-time arrival share per carrier and month, with cancelled and diverted counts."""
    df = flights.select(norm_code("unique_carrier").alias("carrier"), "year", "month",
                        flag_is_one("cancelled").alias("c"), flag_is_one("diverted").alias("d"),
                        _arrived().alias("arrived_row"), "arr_delay")
    out = df.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("scheduled"),
        _count_if(F.col("c")).alias("cancelled"),
        _count_if(F.col("d") & ~F.col("c")).alias("diverted"),
        _count_if(F.col("arrived_row")).alias("arrived"),
        _count_if(F.col("arrived_row") & (F.col("arr_delay") < late_minutes)).alias("on_time"),
    )
    return out.withColumn("on_time_share",
                          F.when(F.col("arrived") > 0, F.col("on_time") / F.col("arrived")))


def route_reliability_rolling(flights: DataFrame, days: int = 28, late_minutes: int = 15) -> DataFrame:
    """Per route and day, the on-time arrival share over the ``days`` days ending that day.

    Flights are first combined per (origin, dest, date), so the window that
    follows sees at most one row per route and calendar day: a hot route
    grows its window input by days, never by flights. Rows without a known
    date are left out. Returns ``origin``, ``dest``, ``flight_date``, that
    day's ``arrivals`` and ``on_time``, their sums over the window
    (``arrivals_window``, ``on_time_window``) and ``on_time_share_window``
    (null when no flight arrived in the window).
    """
    arrived = _arrived()
    daily = (flights.select(norm_code("origin").alias("origin"), norm_code("dest").alias("dest"),
                            flight_date().alias("flight_date"), arrived.alias("a"), "arr_delay")
             .where(F.col("flight_date").isNotNull())
             .groupBy("origin", "dest", "flight_date")
             .agg(_count_if(F.col("a")).alias("arrivals"),
                  _count_if(F.col("a") & (F.col("arr_delay") < late_minutes)).alias("on_time")))
    w = (Window.partitionBy("origin", "dest")
         .orderBy(F.datediff("flight_date", F.lit("1970-01-01").cast("date")))
         .rangeBetween(-(days - 1), 0))
    out = daily.select("*", F.sum("arrivals").over(w).alias("arrivals_window"),
                       F.sum("on_time").over(w).alias("on_time_window"))
    return out.withColumn("on_time_share_window",
                          F.when(F.col("arrivals_window") > 0,
                                 F.col("on_time_window") / F.col("arrivals_window")))


def cancellation_rates(flights: DataFrame) -> DataFrame:
    """Cancellations per carrier, split by reason code A-D, with the cancellation rate."""
    code = norm_code("cancellation_code")
    c = flag_is_one("cancelled")
    aggs = [F.count(F.lit(1)).alias("flights"), _count_if(c).alias("cancelled"),
            _count_if(F.col("cancelled").isNull()).alias("unknown_status")]
    for letter in "ABCD":
        aggs.append(_count_if(c & (code == letter)).alias(f"code_{letter.lower()}"))
    aggs.append(_count_if(c & (code.isNull() | ~code.isin("A", "B", "C", "D"))).alias("code_other"))
    out = flights.groupBy(norm_code("unique_carrier").alias("carrier")).agg(*aggs)
    return out.withColumn("rate", F.col("cancelled") / F.col("flights"))


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """Minutes of arrival delay by cause per carrier and year, over flights not cancelled."""
    causes = [("carrier_delay", "carrier_minutes"), ("weather_delay", "weather_minutes"),
              ("nas_delay", "nas_minutes"), ("security_delay", "security_minutes"),
              ("late_aircraft_delay", "late_aircraft_minutes")]
    aggs = [_count_if(F.col("arr_delay") >= 15).alias("late_flights")]
    aggs += [F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint")).alias(a) for c, a in causes]
    return (flights.where(_departed())
            .groupBy(norm_code("unique_carrier").alias("carrier"), "year").agg(*aggs))


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Per (origin, dest) route: flights, cancellations, mean departure and arrival delay, worst arrival delay."""
    dep = F.when(_departed(), F.col("dep_delay"))
    arr = F.when(flag_not_one("cancelled") & flag_not_one("diverted"), F.col("arr_delay"))
    return (flights.groupBy(norm_code("origin").alias("origin"), norm_code("dest").alias("dest"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 _count_if(flag_is_one("cancelled")).alias("cancelled"),
                 F.avg(dep).alias("avg_dep_delay"),
                 F.avg(arr).alias("avg_arr_delay"),
                 F.max(arr).alias("max_arr_delay")))


def top_delayed_routes(flights: DataFrame, k: int = 20, min_arrived: int = 30) -> DataFrame:
    """The ``k`` routes with the highest mean arrival delay among routes with enough arrivals.

    The route aggregate is small; ``orderBy().limit()`` is a top-k per task
    followed by one merge of at most ``k`` rows per task, never a global sort.
    """
    routes = (flights.where(_arrived())
              .groupBy(norm_code("origin").alias("origin"), norm_code("dest").alias("dest"))
              .agg(F.count(F.lit(1)).alias("arrived"), F.avg("arr_delay").alias("avg_arr_delay"))
              .where(F.col("arrived") >= min_arrived))
    order = [F.col("avg_arr_delay").desc(), F.col("origin").asc(), F.col("dest").asc()]
    top = routes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "origin", "dest", "arrived", "avg_arr_delay")


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Departures, cancelled departures and arrivals per airport and flight date.

    Each flight yields an origin event and a destination event (one ``explode``
    of two structs), then one grouped aggregate counts them.
    """
    c = flag_is_one("cancelled")
    d = flag_is_one("diverted")
    events = F.array(
        F.struct(norm_code("origin").alias("airport"), (~c).cast("int").alias("dep"),
                 c.cast("int").alias("cdep"), F.lit(0).alias("arr")),
        F.struct(norm_code("dest").alias("airport"), F.lit(0).alias("dep"),
                 F.lit(0).alias("cdep"), (~c & ~d).cast("int").alias("arr")),
    )
    ev = flights.select(flight_date().alias("flight_date"), F.inline(events))
    return (ev.groupBy("airport", "flight_date")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("cdep").cast("bigint").alias("cancelled_departures"),
                 F.sum("arr").cast("bigint").alias("arrivals")))


def delay_by_origin_state(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights, departures and mean departure delay per state of the origin airport.

    Flights are first aggregated per origin code (a few thousand rows at most),
    and only that aggregate is joined to the airport table, then folded per state.
    """
    dep = F.when(_departed(), F.col("dep_delay"))
    per_origin = (flights.groupBy(norm_code("origin").alias("iata"))
                  .agg(F.count(F.lit(1)).alias("flights"),
                       _count_if(_departed()).alias("departed"),
                       F.sum(dep.cast("bigint")).alias("dep_sum"),
                       F.count(dep).alias("dep_n")))
    ref = airports.select("iata", F.lit(True).alias("_matched"), "state")
    joined = per_origin.join(ref, on="iata", how="left")
    label = (F.when(F.col("_matched").isNull(), F.lit("(unknown airport)"))
             .when(F.col("state").isNull(), F.lit("(no state)"))
             .otherwise(F.col("state")))
    out = joined.groupBy(label.alias("state_label")).agg(
        F.sum("flights").cast("bigint").alias("flights"),
        F.sum("departed").cast("bigint").alias("departed"),
        F.sum("dep_sum").alias("_s"), F.sum("dep_n").alias("_n"))
    return out.select("state_label", "flights", "departed",
                      F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_dep_delay"))


def carrier_report_named(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per carrier, labelled with the carrier's name."""
    arr = F.when(flag_not_one("cancelled") & flag_not_one("diverted"), F.col("arr_delay"))
    per = (flights.groupBy(norm_code("unique_carrier").alias("carrier"))
           .agg(F.count(F.lit(1)).alias("flights"), F.avg(arr).alias("avg_arr_delay")))
    names = carriers.select(F.col("code").alias("carrier"), F.trim(F.col("description")).alias("name"))
    joined = per.join(names, on="carrier", how="left")
    return joined.select("carrier", "name", "flights", "avg_arr_delay")


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Flights, block minutes and distinct origins per usable tail number and day."""
    df = (flights.where(flag_not_one("cancelled"))
          .select(clean_tail("tail_num").alias("tail"), flight_date().alias("flight_date"),
                  F.coalesce(F.col("actual_elapsed_time"), F.lit(0)).cast("bigint").alias("block"),
                  norm_code("origin").alias("origin"))
          .where(F.col("tail").isNotNull()))
    return df.groupBy("tail", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("block").alias("block_minutes"),
        F.countDistinct("origin").alias("origins"))


def _flown_legs(flights: DataFrame, *extra: str) -> DataFrame:
    """Flown legs of usable tail numbers (not cancelled or diverted, both clocks known).

    Columns: ``flight_id``, ``tail``, ``d`` (flight date), ``crs_dep_time``, ``dep_min``,
    ``arr_min``, ``origin``, ``dest``, ``arr_delay``, ``dep_delay`` and ``extra``.
    """
    return (flights.where(flag_not_one("cancelled") & flag_not_one("diverted")
                          & F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull())
            .select("flight_id", clean_tail("tail_num").alias("tail"), flight_date().alias("d"),
                    "crs_dep_time", hhmm_minutes("dep_time").alias("dep_min"),
                    hhmm_minutes("arr_time").alias("arr_min"),
                    norm_code("origin").alias("origin"), norm_code("dest").alias("dest"),
                    "arr_delay", "dep_delay", *extra)
            .where(F.col("tail").isNotNull()))


def consecutive_legs(flights: DataFrame) -> DataFrame:
    """Each flown leg of a usable tail number with the aircraft's next leg on the same day.

    Legs of one (tail, date) are ordered by scheduled departure, then flight
    id. The pairing is range-partitioned on that whole key
    (:func:`aloft.operators.ordered.with_successor`), so even an aircraft-day
    holding a large share of all rows is spread over many tasks. Returns this
    leg's ``flight_id``, ``arr_min``, ``dest`` and ``arr_delay`` with the next
    leg's ``next_flight_id``, ``next_dep``, ``next_origin`` and
    ``next_dep_delay``; the last leg of a day has nulls for the next leg.
    """
    paired = with_successor(_flown_legs(flights), ["tail", "d"], ["crs_dep_time", "flight_id"],
                            ["flight_id", "dep_min", "origin", "dep_delay"])
    return paired.select("flight_id", "arr_min", "dest", "arr_delay", "next_flight_id",
                         F.col("next_dep_min").alias("next_dep"), "next_origin", "next_dep_delay")


def aircraft_turnaround(flights: DataFrame) -> DataFrame:
    """Ground time from each leg's arrival to the aircraft's next departure on the same day."""
    return (consecutive_legs(flights).where(F.col("next_flight_id").isNotNull())
            .select("flight_id", "next_flight_id",
                    (F.col("next_dep") - F.col("arr_min")).cast("int").alias("ground_minutes"),
                    (F.col("dest") == F.col("next_origin")).alias("same_airport")))


def delay_propagation_by_tail(flights: DataFrame, width: int = 15, late_minutes: int = 15) -> DataFrame:
    """How an aircraft's late arrival carries into the departure of its next leg that day.

    Pairs of consecutive legs (as in :func:`aircraft_turnaround`) are binned
    by the arrival delay of the first leg, ``width`` minutes per bin (a null
    delay forms its own bin). Per bin: the pairs, the mean departure delay of
    the next leg, the share of next legs leaving ``late_minutes`` or more late
    (among those with a known departure delay) and the mean ground time.
    """
    pairs = consecutive_legs(flights).where(F.col("next_flight_id").isNotNull())
    late = F.when(F.col("next_dep_delay").isNotNull(),
                  (F.col("next_dep_delay") >= late_minutes).cast("double"))
    return (pairs.groupBy((F.floor(F.col("arr_delay") / width) * width).cast("bigint").alias("arr_delay_bin"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg("next_dep_delay").alias("avg_next_dep_delay"),
                 F.avg(late).alias("late_next_share"),
                 F.avg(F.col("next_dep") - F.col("arr_min")).alias("avg_ground_minutes")))


def turnaround_delay_recovery(flights: DataFrame) -> DataFrame:
    """Delay an aircraft recovers on the ground between consecutive legs, per station.

    Pairs of consecutive legs (as in :func:`aircraft_turnaround`) where the
    next leg leaves from the airport the first one arrived at, with both the
    arrival delay and the next departure delay known. The recovered minutes
    of a pair are the inbound arrival delay minus the outbound departure
    delay (negative when the station adds delay). Per ``station``: the
    ``pairs``, the ``recovered_pairs`` with a positive recovery, the
    ``avg_recovered_minutes`` and the ``avg_ground_minutes``.
    """
    pairs = (consecutive_legs(flights)
             .where(F.col("next_flight_id").isNotNull() & (F.col("dest") == F.col("next_origin"))
                    & F.col("arr_delay").isNotNull() & F.col("next_dep_delay").isNotNull())
             .select(F.col("dest").alias("station"),
                     (F.col("arr_delay") - F.col("next_dep_delay")).alias("recovered"),
                     (F.col("next_dep") - F.col("arr_min")).alias("ground")))
    return (pairs.groupBy("station")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count(F.when(F.col("recovered") > 0, 1)).alias("recovered_pairs"),
                 F.avg("recovered").alias("avg_recovered_minutes"),
                 F.avg("ground").alias("avg_ground_minutes")))


def delay_cascade_length(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per aircraft and day, the longest run of consecutive legs that each leave ``late_minutes`` or more late.

    The legs of a usable tail number that were not cancelled, in order of
    scheduled departure, then flight id; a leg with an unknown departure delay
    counts as not late and ends a run. Every leg that is not late opens a new
    segment (:func:`aloft.operators.ordered.with_segment_start`, split across
    tasks for a hot aircraft-day), so the late legs of a segment are one run.
    Returns ``tail``, ``flight_date``, ``legs``, ``late_legs`` and
    ``longest_late_run`` (0 when no leg left late).
    """
    legs = (flights.where(flag_not_one("cancelled"))
            .select("flight_id", clean_tail("tail_num").alias("tail"), flight_date().alias("flight_date"),
                    "crs_dep_time",
                    F.coalesce(F.col("dep_delay") >= late_minutes, F.lit(False)).alias("late"))
            .where(F.col("tail").isNotNull())
            .withColumn("on_time", ~F.col("late")))
    segments = with_segment_start(legs, ["tail", "flight_date"], ["crs_dep_time", "flight_id"],
                                  starts="on_time", label="flight_id", out_name="segment")
    runs = (segments.groupBy("tail", "flight_date", "segment")
            .agg(F.count(F.lit(1)).alias("legs"), F.count(F.when(F.col("late"), 1)).alias("late_legs")))
    return runs.groupBy("tail", "flight_date").agg(
        F.sum("legs").alias("legs"), F.sum("late_legs").alias("late_legs"),
        F.max("late_legs").alias("longest_late_run"))


def late_aircraft_attribution(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Departure delay that follows a late inbound aircraft, against the reported late-aircraft cause.

    Every flown leg that has an earlier leg of the same aircraft on the same
    day (paired as in :func:`aircraft_turnaround`) is counted under its own
    carrier and month. Its inbound leg is late when that leg arrived
    ``late_minutes`` or more late. Per carrier, year and month: ``legs``,
    ``late_inbound_legs``, the positive departure delay minutes of those legs
    (``late_inbound_dep_delay_minutes``), and the reported
    ``late_aircraft_delay`` minutes over all legs and over the late-inbound
    legs, so the reported cause can be checked against the rotations.
    """
    legs = _flown_legs(flights, "year", "month", "late_aircraft_delay", "unique_carrier")
    paired = with_successor(legs, ["tail", "d"], ["crs_dep_time", "flight_id"],
                            ["flight_id", "unique_carrier", "year", "month", "dep_delay", "late_aircraft_delay"])
    pairs = paired.where(F.col("next_flight_id").isNotNull())
    late_inbound = F.coalesce(F.col("arr_delay") >= late_minutes, F.lit(False))
    delay = F.greatest(F.coalesce(F.col("next_dep_delay"), F.lit(0)), F.lit(0)).cast("bigint")
    reported = F.coalesce(F.col("next_late_aircraft_delay"), F.lit(0)).cast("bigint")
    return (pairs.groupBy(norm_code("next_unique_carrier").alias("carrier"), F.col("next_year").alias("year"),
                          F.col("next_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("legs"), F.count(F.when(late_inbound, 1)).alias("late_inbound_legs"),
                 F.sum(F.when(late_inbound, delay).otherwise(F.lit(0))).alias("late_inbound_dep_delay_minutes"),
                 F.sum(reported).alias("reported_late_aircraft_minutes"),
                 F.sum(F.when(late_inbound, reported).otherwise(F.lit(0))).alias("reported_on_late_inbound")))


def schedule_padding_by_route(flights: DataFrame) -> DataFrame:
    """Mean scheduled-minus-actual block time per route and the share of flights that overrun."""
    used = (flag_not_one("cancelled") & flag_not_one("diverted")
            & F.col("crs_elapsed_time").isNotNull() & F.col("actual_elapsed_time").isNotNull())
    return (flights.where(used)
            .groupBy(norm_code("origin").alias("origin"), norm_code("dest").alias("dest"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg(F.col("crs_elapsed_time") - F.col("actual_elapsed_time")).alias("avg_padding"),
                 F.avg((F.col("actual_elapsed_time") > F.col("crs_elapsed_time")).cast("double"))
                 .alias("overrun_share")))


def taxi_out_by_origin_hour(flights: DataFrame) -> DataFrame:
    """Mean and longest taxi-out per origin airport and scheduled departure hour."""
    return (flights.where(_departed() & F.col("taxi_out").isNotNull())
            .groupBy(norm_code("origin").alias("origin"), _hour_of().alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("taxi_out").alias("avg_taxi_out"),
                 F.max("taxi_out").cast("int").alias("max_taxi_out")))


def delay_by_weekday_hour(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Mean arrival delay and late share by day of week and scheduled departure hour."""
    return (flights.where(_arrived())
            .groupBy("day_of_week", _hour_of().alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("avg_arr_delay"),
                 F.avg((F.col("arr_delay") >= late_minutes).cast("double")).alias("late_share")))


def label_histogram(flights: DataFrame, width: int = 15) -> DataFrame:
    """Flown flights per ``width``-minute arrival-delay bin, with each bin's share.

    A null delay forms its own bin with a null start. The total for the share
    is taken over the (small) binned result, not over the flights.
    """
    bins = (flights.where(F.coalesce(F.col("cancelled"), F.lit(0)) == 0)
            .groupBy((F.floor(F.col("arr_delay") / width) * width).cast("bigint").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("flights")))
    total = F.sum("flights").over(Window.partitionBy())
    return bins.select("bin_start", "flights", (F.col("flights") / total).alias("share"))


def clock_anomalies(flights: DataFrame, columns: tuple[str, ...] = ("dep_time", "crs_dep_time",
                                                                      "arr_time", "crs_arr_time")) -> DataFrame:
    """One row per (flight, clock column) whose value cannot be a time of day.

    ``minutes`` is what the unchecked conversion makes of it.
    """
    from aloft.functions.clocks import clock_to_minutes, is_clock_anomaly
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("value")) for c in columns])
    long = flights.select("flight_id", F.inline(cells))
    return (long.where(F.col("value").isNotNull() & is_clock_anomaly("value"))
            .select("flight_id", "column", "value", clock_to_minutes("value").alias("minutes")))
