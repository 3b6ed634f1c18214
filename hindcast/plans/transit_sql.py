"""DuckDB statements of the transit relations (see ``transit.py``)."""

RADIUS_M = 6371000


def _distance(p: str, s: str) -> str:
    """Great-circle metres between two rows, by the angle between their unit vectors' chord."""
    axes = [f"cos(radians({{r}}.latitude)) * {f}(radians({{r}}.longitude))" for f in ("cos", "sin")] + ["sin(radians({r}.latitude))"]
    chord = " + ".join(f"pow({a.format(r=p)} - {a.format(r=s)}, 2)" for a in axes)
    return f"2 * {RADIUS_M} * asin(least(1, sqrt({chord}) / 2))"


STOP_ARRIVALS_SQL = f"""
select p.trip_id, p.service_date, s.stop_id, min(p.observed_at) as arrived_at
from vehicle_positions p, transit_stops s
where exists (from transit_stop_times t where t.trip_id = p.trip_id and t.stop_id = s.stop_id)
  and p.service_date is not null and p.observed_at is not null and {_distance("p", "s")} <= 150
group by all
"""

VEHICLE_REPORTS_SQL = """
select vehicle_id, trip_id, service_date, latitude, longitude, observed_at, min(fetched_at) as fetched_at
from vehicle_positions
where observed_at is not null and abs(latitude) <= 90 and abs(longitude) <= 180 and abs(latitude) + abs(longitude) > 0
group by all
"""

UNSERVED_TRIPS_SQL = """
select t.trip_id, d.service_date, t.route_id, t.route_name
from transit_trips t, (select distinct service_date from vehicle_positions where service_date is not null) d
where list_contains(t.weekdays, isodow(d.service_date))
  and not exists (from vehicle_positions p where p.trip_id = t.trip_id and p.service_date = d.service_date)
"""

# An instant as UTC text plus an interval; timetable days start at 16:00 UTC of the day before.
_DUE_AT = """(({day}::timestamp - interval 8 hour + to_seconds(
  split_part({time}, ':', 1)::bigint * 3600 + split_part({time}, ':', 2)::bigint * 60 + split_part({time}, ':', 3)::bigint)) at time zone 'UTC')"""
_TIMED = "regexp_full_match(arrival_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')"

POSITIONS_AT_DUE_TIMES_SQL = f"""
with reports as ({VEHICLE_REPORTS_SQL}),
calls as (
  select distinct r.trip_id, r.service_date, stop_sequence, stop_id, {_DUE_AT.format(day="r.service_date", time="arrival_time")} as due_at
  from (select distinct trip_id, service_date from reports where service_date is not null) r
  join (from transit_stop_times where {_TIMED}) using (trip_id)
),
found as (
  select c.*, (select max(observed_at) from reports p
               where p.trip_id = c.trip_id and p.service_date = c.service_date and p.observed_at <= c.due_at) as observed_at
  from calls c
)
select f.trip_id, f.service_date, f.stop_sequence, f.stop_id, f.due_at, f.observed_at, min({_distance("p", "s")}) as distance_m
from found f
left join reports p on p.trip_id = f.trip_id and p.service_date = f.service_date and p.observed_at = f.observed_at
left join transit_stops s on s.stop_id = f.stop_id
group by all
"""

BUNCHED_TRIPS_SQL = f"""
with arrivals as (from ({STOP_ARRIVALS_SQL}) join transit_trips using (trip_id))
select a.route_id, a.stop_id, a.trip_id as first_trip_id, a.service_date as first_service_date, a.arrived_at as first_arrived_at,
       b.trip_id as second_trip_id, b.service_date as second_service_date, b.arrived_at as second_arrived_at
from arrivals a join arrivals b
  on a.route_id = b.route_id and a.stop_id = b.stop_id
 and (a.arrived_at, a.trip_id, a.service_date) < (b.arrived_at, b.trip_id, b.service_date)
 and b.arrived_at <= a.arrived_at + interval 5 minute
"""

TRANSIT_RELIABILITY_SQL = f"""
with calls as (
  select trip_id, stop_id, arrival_time, stop_sequence > min(stop_sequence) over (partition by trip_id) as later from transit_stop_times
),
late as (
  select route_id, route_name, min({_DUE_AT.format(day="service_date", time="arrival_time")}) as due_at, epoch(any_value(arrived_at)) - epoch(min({_DUE_AT.format(day="service_date", time="arrival_time")})) as delay
  from ({STOP_ARRIVALS_SQL}) join (from calls where later and {_TIMED}) using (trip_id, stop_id) join transit_trips using (trip_id)
  group by trip_id, service_date, stop_id, route_id, route_name
)
select route_id, route_name, cast(extract(hour from (due_at at time zone 'UTC') + interval 8 hour) as int) as hour, count(*) as arrivals,
       avg(delay) as mean_delay_s, quantile_cont(delay, 0.5) as median_delay_s, quantile_cont(delay, 0.9) as p90_delay_s,
       avg(case when delay between -60 and 300 then 1.0 else 0.0 end) as on_time_share
from late group by all
"""

VEHICLE_SILENCES_SQL = """
with instants as (select distinct vehicle_id, observed_at from vehicle_positions where observed_at is not null),
gaps as (select vehicle_id, observed_at as silent_since, lead(observed_at) over (partition by vehicle_id order by observed_at) as resumed_at from instants)
select g.*, exists (
    from vehicle_positions a join vehicle_positions b using (vehicle_id, trip_id, service_date)
    where a.vehicle_id = g.vehicle_id and a.observed_at = g.silent_since and b.observed_at = g.resumed_at
  ) as within_run
from gaps g
where coalesce(resumed_at, (select max(observed_at) from instants)) > silent_since + interval 10 minute
"""
