"""DuckDB statements of the payload scans (see ``payloads.py`` and ``runlog.py``)."""

_RECORDS = """
  select p.payload_id, p.pulled_at, p.source_path, t.i - 1 as record_index,
         json_extract(p.body, '$[' || (t.i - 1) || ']') as r
  from ok p, range(1, cast(json_array_length(p.body) as bigint) + 1) t(i)
"""

_OK = """
ok as (select * from payloads
       where http_status = 200 and json_valid(body) and json_type(body) = 'ARRAY')
"""

_TEXT_FIELDS = ("morning_forecast", "afternoon_forecast", "night_forecast", "summary_forecast", "summary_when")

SCAN_PAYLOADS_SQL = f"""
with {_OK}, rec as ({_RECORDS})
select payload_id, cast(record_index as int) as record_index, pulled_at,
       json_extract_string(r, '$.location.location_id') as location_id,
       json_extract_string(r, '$.location.location_name') as location_name,
       json_extract_string(r, '$.date') as date,
       {", ".join(f"json_extract_string(r, '$.{k}') as {k}" for k in _TEXT_FIELDS)},
       json_extract_string(r, '$.min_temp') as min_temp,
       json_extract_string(r, '$.max_temp') as max_temp
from rec
"""

_REQUIRED = (
    "location", "date", "morning_forecast", "afternoon_forecast", "night_forecast",
    "summary_forecast", "summary_when", "min_temp", "max_temp",
)
_MISSING_TOP = " or ".join(
    f"not coalesce(list_contains(json_keys(r), '{k}'), false)" for k in _REQUIRED
)
_LOC_IS_OBJECT = "coalesce(json_type(r, '$.location') = 'OBJECT', false)"
_MISSING_LOC = (
    f"({_LOC_IS_OBJECT} and (not list_contains(json_keys(r, '$.location'), 'location_id') "
    f"or not list_contains(json_keys(r, '$.location'), 'location_name')))"
)
_DATE = "json_extract_string(r, '$.date')"
_BAD_DATE = (
    f"({_DATE} is not null and not (regexp_full_match({_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"and try_cast({_DATE} as date) is not null))"
)

_ASSESSED = f"""
rec as ({_RECORDS}),
bad as (
  select payload_id, record_index,
         case when coalesce(json_type(r) <> 'OBJECT', true) or {_MISSING_TOP} or {_MISSING_LOC} then 'missing_key'
              when not {_LOC_IS_OBJECT} then 'null_location'
              when {_BAD_DATE} then 'invalid_date' end as reason
  from rec
),
first_bad as (
  select payload_id, arg_min(reason, record_index) as reason, min(record_index) as record_index
  from bad where reason is not null group by payload_id
),
assessed as (
  select p.payload_id, p.source_path,
         case when p.http_status is null or p.http_status <> 200 then 'http_status'
              when not json_valid(p.body) then 'unparsable'
              when json_type(p.body) <> 'ARRAY' then 'not_array'
              else f.reason end as reason,
         case when p.http_status = 200 and json_valid(p.body) and json_type(p.body) = 'ARRAY'
              then f.record_index end as record_index
  from payloads p left join first_bad f using (payload_id)
)
"""

PAYLOAD_DEFECTS_SQL = f"""
with {_OK}, {_ASSESSED}
select payload_id, source_path, reason, cast(record_index as int) as record_index
from assessed where reason is not null
"""


def _int(text: str) -> str:
    return (
        f"case when regexp_full_match({text}, '-?[0-9]+(\\.0+)?') "
        f"then cast(regexp_extract({text}, '^(-?[0-9]+)', 1) as bigint) end"
    )


_HISTORY_SELECT = f"""
       json_extract_string(r, '$.location.location_id') as location_id,
       json_extract_string(r, '$.location.location_name') as location_name,
       try_cast({_DATE} as date) as forecast_date,
       {", ".join(f"json_extract_string(r, '$.{k}') as {k}" for k in _TEXT_FIELDS)},
       {_int("json_extract_string(r, '$.min_temp')")} as min_temp,
       {_int("json_extract_string(r, '$.max_temp')")} as max_temp,
       pulled_at as ingested_at
"""

INGEST_SNAPSHOT_SQL = f"""
with {_OK}, {_ASSESSED}
select {_HISTORY_SELECT}
from rec join assessed j using (payload_id) where j.reason is null
"""

LIMIT_RECORDS_SQL = f"""
with {_OK}, {_ASSESSED.replace("  from rec\n),", "  from rec where record_index < 5\n),")}
select rec.payload_id, cast(rec.record_index as int) as record_index, {_HISTORY_SELECT}
from rec join assessed j using (payload_id) where j.reason is null and rec.record_index < 5
"""

_KNOWN = "['location', 'date', 'morning_forecast', 'afternoon_forecast', 'night_forecast', 'summary_forecast', 'summary_when', 'min_temp', 'max_temp']"

UNKNOWN_PAYLOAD_FIELDS_SQL = f"""
with {_OK}, rec as ({_RECORDS}),
fields as (
  select payload_id, pulled_at, record_index, 'record' as level, unnest(json_keys(r)) as field
  from rec where json_type(r) = 'OBJECT'
  union all
  select payload_id, pulled_at, record_index, 'location', unnest(json_keys(r, '$.location'))
  from rec where json_type(r) = 'OBJECT' and json_type(r, '$.location') = 'OBJECT'
),
unknown as (
  select distinct * from fields
  where (level = 'record' and not list_contains({_KNOWN}, field))
     or (level = 'location' and field not in ('location_id', 'location_name'))
)
select level, field, cast(count(distinct payload_id) as bigint) as payloads,
       cast(count(*) as bigint) as records, min(pulled_at) as first_pulled_at
from unknown group by 1, 2
"""

DUPLICATE_PAYLOADS_SQL = """
select arg_min(payload_id, (saved_at, payload_id)) as kept_payload_id, pulled_at,
       cast(count(*) as bigint) as copies, list_sort(list(payload_id)) as payload_ids
from payloads group by pulled_at, http_status, body having count(*) > 1
"""

LATE_PAYLOADS_SQL = """
select payload_id, pulled_at, saved_at,
       cast(timezone('UTC', pulled_at) + interval 8 hour as date) as issue_date,
       (epoch_us(saved_at) - epoch_us(pulled_at)) / 3600000000.0 as delay_hours
from payloads where saved_at > pulled_at + interval 24 hour
"""

LOAD_RUN_STATUS_SQL = """
with runs as (
  select distinct * from load_runs where payload_id in (select payload_id from payloads)
), per as (
  select payload_id, count(distinct run_id) as attempts,
         arg_max(status, (started_at, run_id)) as last_status,
         bool_or(status = 'succeeded') as succeeded,
         bool_or(status = 'running' and finished_at is null) as running
  from runs group by payload_id
)
select p.payload_id, cast(coalesce(attempts, 0) as bigint) as attempts, last_status,
       coalesce(succeeded, false) as succeeded,
       coalesce(running, false) and not coalesce(succeeded, false) as stuck,
       not coalesce(succeeded, false) as needs_load
from payloads p left join per using (payload_id)
"""

INGEST_RECONCILIATION_SQL = f"""
with {_OK}, {_ASSESSED},
rows as (
  select rec.payload_id, {_HISTORY_SELECT}
  from rec join assessed j using (payload_id) where j.reason is null
),
keys as (select distinct location_id, forecast_date, ingested_at from forecast_history),
found as (
  select r.payload_id, k.location_id is not null as loaded
  from rows r left join keys k
    on r.location_id = k.location_id and r.forecast_date = k.forecast_date and r.ingested_at = k.ingested_at
)
select p.payload_id, p.pulled_at, cast(count(f.payload_id) as bigint) as records,
       cast(coalesce(count_if(f.loaded), 0) as bigint) as loaded_records,
       cast(count(f.payload_id) - coalesce(count_if(f.loaded), 0) as bigint) as missing_records,
       count(f.payload_id) = coalesce(count_if(f.loaded), 0) as complete
from payloads p join assessed j on p.payload_id = j.payload_id and j.reason is null
left join found f on f.payload_id = p.payload_id
group by p.payload_id, p.pulled_at
"""


def ingest_rows_sql(source: str) -> str:
    """INGEST_SNAPSHOT_SQL over another relation of payload rows than ``payloads``."""
    return INGEST_SNAPSHOT_SQL.replace("from payloads\n", f"from {source}\n").replace(
        "from payloads p left join", f"from {source} p left join"
    )


RESUME_INGEST_SQL = ingest_rows_sql("pending").replace(
    "with \nok as",
    "with pending as (select * from payloads where payload_id not in "
    "(select payload_id from load_runs where status = 'succeeded' and payload_id is not null)),\nok as",
    1,
)

_ISSUE_DATE = "cast(timezone('UTC', ingested_at) + interval 8 hour as date)"

RELOAD_ISSUE_DAYS_SQL = f"""
with batch as ({INGEST_SNAPSHOT_SQL})
select * from forecast_history
where {_ISSUE_DATE} not in (select distinct {_ISSUE_DATE} from batch)
union all
select * from batch
"""


def _upsert_sql() -> str:
    from hindcast.plans.snapshots_sql import latest_forecast_sql

    return (
        f"with batch as ({INGEST_SNAPSHOT_SQL}), merged as "
        f"(select * from forecast_history union all select * from batch)\n"
        + latest_forecast_sql("merged")
    )


UPSERT_LATEST_FORECAST_SQL = _upsert_sql()

OVERDUE_LOADS_SQL = """
select p.payload_id, p.source_path, p.saved_at, p.saved_at + interval 24 hour as due_at,
       (select count(distinct run_id) from load_runs r where r.payload_id = p.payload_id and r.started_at <= p.saved_at + interval 24 hour) as attempts
from payloads p
where not exists (from load_runs r where r.payload_id = p.payload_id and r.status = 'succeeded' and r.finished_at <= p.saved_at + interval 24 hour)
"""
