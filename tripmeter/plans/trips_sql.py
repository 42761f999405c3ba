"""DuckDB SQL that states the results of the trip-table jobs, over a view named ``taxi_trips``.

Used by the tests to check each job against an independent formulation of its rules.
"""

# Plain or exponent decimal, NaN or Infinity (raw-text rule); decimal or NaN (typed rule).
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPECIAL = rf"{_DECIMAL}|[+-]?NaN|[+-]?Infinity"
_DEC_NAN = rf"{_DECIMAL}|[+-]?NaN"


def lenient(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '{_SPECIAL}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"


def truncated(x: str) -> str:
    return f"TRY_CAST(trunc({lenient(x)}) AS INTEGER)"


def typed_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def typed_float(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{_DEC_NAN}') THEN TRY_CAST({x} AS FLOAT) END"


def typed_ts(x: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{1,2}}-\d{{1,2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
    )


def date_text(x: str) -> str:
    return rf"trim(regexp_replace({x}, '\s\d{{2}}:\d{{2}}:\d{{2}}', '', 'g'))"


def text_month(x: str) -> str:
    d = date_text(x)
    return (
        rf"CAST(CASE WHEN regexp_full_match({d}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') "
        f"THEN month(try_strptime({d}, '%Y-%m-%d')) END AS INTEGER)"
    )


def text_year(x: str) -> str:
    d = date_text(x)
    return (
        rf"CAST(CASE WHEN regexp_full_match({d}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') "
        f"THEN year(try_strptime({d}, '%Y-%m-%d')) END AS INTEGER)"
    )


_NUMBERS = f"""
SELECT *, {text_month('trip_start_timestamp')} AS m, {lenient('trip_total')} AS amount,
       {lenient('trip_miles')} AS miles_n, {truncated('trip_seconds')} AS secs_n
FROM taxi_trips"""

_QUALIFYING = f"SELECT * FROM ({_NUMBERS}) WHERE payment_type = 'Cash' AND miles_n > 1.0 AND secs_n > 60"

MONTHLY_CASH_TOTALS = f"""
SELECT m AS month, CAST(sum(amount) AS DOUBLE) AS total
FROM ({_QUALIFYING}) GROUP BY m ORDER BY m NULLS FIRST"""

FIRST_MONTHS = f"SELECT * FROM ({MONTHLY_CASH_TOTALS}) ORDER BY month NULLS FIRST LIMIT 12"

COERCE_TRIP_NUMBERS = f"""
SELECT trip_seconds, trip_miles, trip_total, {truncated('trip_seconds')} AS seconds,
       {lenient('trip_miles')} AS miles, {lenient('trip_total')} AS total
FROM taxi_trips"""

_ALL_COLUMNS = "* EXCLUDE (m, amount, miles_n, secs_n)"

FILTER_DURATION = f"SELECT {_ALL_COLUMNS} FROM ({_NUMBERS}) WHERE secs_n > 60"
FILTER_DISTANCE = f"SELECT {_ALL_COLUMNS} FROM ({_NUMBERS}) WHERE miles_n > 1.0"
FILTER_PAYMENT_EQUALS = "SELECT * FROM taxi_trips WHERE payment_type = 'Cash'"
FILTER_PAYMENT_CONTAINS = "SELECT * FROM taxi_trips WHERE contains(payment_type, 'Cash')"
QUALIFYING_TRIPS = f"SELECT {_ALL_COLUMNS} FROM ({_QUALIFYING})"

STRIP_TIME = rf"""
SELECT DISTINCT trip_start_timestamp,
       regexp_replace(trip_start_timestamp, '\s\d{{2}}:\d{{2}}:\d{{2}}', '', 'g') AS date_text
FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL"""

MONTH_OF_TEXT = f"""
SELECT DISTINCT trip_start_timestamp, {text_month('trip_start_timestamp')} AS month
FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL"""

YEAR_MONTH_KEY = r"""
SELECT DISTINCT trip_start_timestamp,
       regexp_replace(trip_start_timestamp, '-\d*\s\d{2}:\d{2}:\d{2}', '', 'g') AS key
FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL"""

YEAR_MONTH_CASH_TOTALS = f"""
SELECT {text_year('trip_start_timestamp')} AS year, m AS month, CAST(sum(amount) AS DOUBLE) AS total
FROM ({_QUALIFYING}) GROUP BY ALL ORDER BY year NULLS FIRST, month NULLS FIRST"""

MONTHLY_TOTALS_BY_PAYMENT_TYPE = f"""
SELECT m AS month, payment_type, count(*)::BIGINT AS trips, CAST(sum(amount) AS DOUBLE) AS total
FROM ({_NUMBERS}) WHERE miles_n > 1.0 AND secs_n > 60 GROUP BY ALL"""

MONTHLY_CASH_TRIP_STATS = f"""
SELECT m AS month, count(*)::BIGINT AS trips, CAST(sum(amount) AS DOUBLE) AS total,
       avg(amount) AS avg_total, avg(miles_n) AS avg_miles, avg(secs_n) AS avg_seconds
FROM ({_QUALIFYING}) GROUP BY m"""

MONTHLY_CASH_TOTALS_DEDUP = f"""
SELECT m AS month, CAST(sum(amount) AS DOUBLE) AS total
FROM (SELECT DISTINCT * FROM ({_QUALIFYING})) GROUP BY m ORDER BY m NULLS FIRST"""

COMPANY_MONTHLY_CASH_TOTALS = f"""
SELECT company, m AS month, CAST(sum(amount) AS DOUBLE) AS total, count(*)::BIGINT AS trips
FROM ({_QUALIFYING}) GROUP BY ALL"""

TOP_TAXIS_BY_CASH_TOTAL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, taxi_id) AS INTEGER) AS rank, *
FROM (SELECT taxi_id, CAST(sum(amount) AS DOUBLE) AS total, count(*)::BIGINT AS trips
      FROM ({_QUALIFYING}) WHERE taxi_id IS NOT NULL GROUP BY taxi_id)
ORDER BY total DESC NULLS LAST, taxi_id LIMIT 10"""

THRESHOLD_SENSITIVITY = f"""
SELECT b.mb AS miles_bound, CAST(b.sb AS INTEGER) AS seconds_bound, m AS month,
       CAST(sum(amount) AS DOUBLE) AS total
FROM ({_NUMBERS}) t,
     (SELECT * FROM (VALUES (0.0), (1.0), (2.0), (5.0)) v(mb), (VALUES (0), (60), (300)) w(sb)) b
WHERE t.payment_type = 'Cash' AND t.miles_n > b.mb AND t.secs_n > b.sb
GROUP BY ALL"""

COUNT_TRIPS = "SELECT count(*)::BIGINT AS trips FROM taxi_trips"

_ERRORS = f"""
SELECT source_file,
       ({typed_ts('trip_start_timestamp')} IS NULL)::BIGINT AS start_errors,
       ({typed_ts('trip_end_timestamp')} IS NULL)::BIGINT AS end_errors,
       ({typed_int('trip_seconds')} IS NULL)::BIGINT AS seconds_errors,
       ({typed_float('trip_miles')} IS NULL)::BIGINT AS miles_errors,
       ({typed_float('trip_total')} IS NULL)::BIGINT AS total_errors
FROM taxi_trips"""

PARSE_ERROR_COUNTS = f"""
SELECT sum(start_errors)::BIGINT AS start_errors, sum(end_errors)::BIGINT AS end_errors,
       sum(seconds_errors)::BIGINT AS seconds_errors, sum(miles_errors)::BIGINT AS miles_errors,
       sum(total_errors)::BIGINT AS total_errors,
       (sum(start_errors) + sum(end_errors) + sum(seconds_errors) + sum(miles_errors)
        + sum(total_errors))::BIGINT AS all_errors
FROM ({_ERRORS})"""

DATA_QUALITY_BY_FILE = f"""
SELECT e.source_file, count(*)::BIGINT AS rows,
       (count(*) - any_value(d.n))::BIGINT AS repeated_rows,
       sum(start_errors)::BIGINT AS start_errors, sum(end_errors)::BIGINT AS end_errors,
       sum(seconds_errors)::BIGINT AS seconds_errors, sum(miles_errors)::BIGINT AS miles_errors,
       sum(total_errors)::BIGINT AS total_errors
FROM ({_ERRORS}) e
JOIN (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM taxi_trips) GROUP BY ALL) d
  ON e.source_file = d.source_file
GROUP BY e.source_file"""

DUPLICATE_TRIP_ROWS = """
SELECT *, count(*)::BIGINT AS copies FROM taxi_trips GROUP BY ALL HAVING count(*) > 1"""

PAYMENT_TYPE_PROFILE = r"""
SELECT payment_type, count(*)::BIGINT AS trips,
       lower(regexp_replace(payment_type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS normalized
FROM taxi_trips GROUP BY payment_type"""

PAYMENT_LABEL = """
SELECT payment_type, coalesce(payment_type, 'None') AS payment, count(*)::BIGINT AS trips
FROM taxi_trips GROUP BY payment_type"""

LATE_DELIVERED_TRIPS = f"""
SELECT source_file, any_value(fm)::INTEGER AS file_month, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE s < first_day)::BIGINT AS late_trips,
       count(*) FILTER (WHERE s >= first_day + INTERVAL 1 MONTH)::BIGINT AS future_trips,
       count(*) FILTER (WHERE s IS NULL)::BIGINT AS unknown_start
FROM (SELECT source_file, {typed_ts('trip_start_timestamp')} AS s,
             CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})_', 2) AS INTEGER) AS fm,
             make_timestamp(CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})_', 1) AS INTEGER),
                            CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})_', 2) AS INTEGER),
                            1, 0, 0, 0) AS first_day
      FROM taxi_trips)
GROUP BY source_file"""

CLEAN_TRIPS = f"""
SELECT CAST(coalesce(month({typed_ts('trip_start_timestamp')}), 1) AS INTEGER) AS month,
       coalesce({typed_int('trip_seconds')}, 0) AS seconds,
       coalesce({typed_float('trip_miles')}, 0.0::FLOAT) AS miles,
       coalesce({typed_float('trip_total')}, 0.0::FLOAT) AS total,
       coalesce(payment_type, 'None') AS payment
FROM taxi_trips"""

MONTH_OR_DEFAULT = f"""
SELECT trip_start_timestamp,
       CAST(coalesce(month({typed_ts('trip_start_timestamp')}), 1) AS INTEGER) AS month
FROM taxi_trips"""

NUMERIC_OR_ZERO = f"""
SELECT trip_seconds, trip_miles, trip_total,
       coalesce({typed_int('trip_seconds')}, 0) AS seconds,
       coalesce(CASE WHEN regexp_full_match(trip_miles, '{_DEC_NAN}') THEN TRY_CAST(trip_miles AS DOUBLE) END, 0.0) AS miles,
       coalesce(CASE WHEN regexp_full_match(trip_total, '{_DEC_NAN}') THEN TRY_CAST(trip_total AS DOUBLE) END, 0.0) AS total
FROM taxi_trips"""

_QUALIFYING_CLEAN = f"""
SELECT * FROM ({CLEAN_TRIPS})
WHERE seconds > 60 AND miles > 1.0 AND NOT isnan(miles) AND contains(payment, 'Cash')"""

MONTH_AMOUNT_PAIRS = f"SELECT month, total FROM ({_QUALIFYING_CLEAN})"

SUM_BY_MONTH = f"""
SELECT month, CAST(sum(total) AS DOUBLE) AS total, count(*)::BIGINT AS trips
FROM ({CLEAN_TRIPS}) GROUP BY month"""

_STRICT = f"""
SELECT source_file,
       CAST(month(CASE WHEN regexp_full_match(trip_start_timestamp,
            '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')
            THEN try_strptime(trip_start_timestamp, '%Y-%m-%d %H:%M:%S') END) AS INTEGER) AS month,
       CASE WHEN payment_type = 'Cash' THEN coalesce(
            CASE WHEN regexp_full_match(trip_total, '{_DEC_NAN}') THEN TRY_CAST(trip_total AS DOUBLE) END,
            0.0) ELSE 0.0 END AS amount,
       coalesce(CASE WHEN regexp_full_match(trip_miles, '{_DEC_NAN}') THEN TRY_CAST(trip_miles AS DOUBLE) END, 0.0) AS mi,
       coalesce(CASE WHEN regexp_full_match(trip_seconds, '{_DEC_NAN}') THEN TRY_CAST(trip_seconds AS DOUBLE) END, 0.0) AS se
FROM taxi_trips"""

FILE_MONTH_SUBTOTALS = f"""
SELECT source_file, month, CAST(sum(amount) AS DOUBLE) AS total FROM ({_STRICT})
WHERE mi > 1.0 AND NOT isnan(mi) AND se > 60 AND NOT isnan(se) GROUP BY ALL"""

MERGE_SUBTOTALS = f"""
SELECT month, CAST(sum(total) AS DOUBLE) AS total FROM ({FILE_MONTH_SUBTOTALS}) GROUP BY month"""

FILL_MONTHS = f"""
SELECT CAST(g.month AS INTEGER) AS month, CAST(coalesce(s.total, 0.0) AS DOUBLE) AS total
FROM range(1, 13) g(month) LEFT JOIN ({MERGE_SUBTOTALS}) s ON s.month = g.month ORDER BY g.month"""

TRIP_TOTAL_MISMATCH = f"""
SELECT source_file, taxi_id, trip_start_timestamp, trip_total,
       round(p, 2) AS parts_sum, round(t - p, 2) AS difference
FROM (SELECT *, {lenient('trip_total')} AS t,
             {lenient('fare')} + {lenient('tips')} + {lenient('tolls')} + {lenient('extras')} AS p
      FROM taxi_trips)
WHERE t IS NOT NULL AND p IS NOT NULL AND abs(t - p) > 0.005"""

NORMALIZED_CASH_TOTALS = rf"""
SELECT m AS month, CAST(sum(CASE WHEN payment_type = 'Cash' THEN amount END) AS DOUBLE) AS exact_total,
       CAST(sum(amount) AS DOUBLE) AS normalized_total,
       count(*) FILTER (WHERE payment_type <> 'Cash')::BIGINT AS variant_trips
FROM ({_NUMBERS})
WHERE lower(regexp_replace(payment_type, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')) = 'cash'
  AND miles_n > 1.0 AND secs_n > 60
GROUP BY m ORDER BY m NULLS FIRST"""

AREA_TRIP_FLOWS = f"""
SELECT {typed_int('pickup_community_area')} AS pickup_area, {typed_int('dropoff_community_area')} AS dropoff_area,
       count(*)::BIGINT AS trips, median(secs_n)::DOUBLE AS median_seconds,
       median(CASE WHEN isfinite(amount) THEN amount END) AS median_total
FROM ({_NUMBERS}) GROUP BY ALL"""

# A shift of eight hours' gap; trips with the same start are peers in both windows.
TAXI_SHIFTS = f"""
WITH trips AS (
  SELECT taxi_id, {typed_ts('trip_start_timestamp')} AS s, {typed_ts('trip_end_timestamp')} AS e,
         {lenient('trip_total')} AS amount
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM taxi_trips)
), kept AS (SELECT * FROM trips WHERE taxi_id IS NOT NULL AND e >= s
), before AS (
  SELECT *, max(e) OVER (PARTITION BY taxi_id ORDER BY s
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS last_end FROM kept
), numbered AS (
  SELECT *, sum(CASE WHEN last_end IS NULL OR s > last_end + INTERVAL 8 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY taxi_id ORDER BY s) AS shift FROM before
)
SELECT taxi_id, min(s) AS shift_start, max(e) AS shift_end, count(*)::BIGINT AS trips, sum(amount) AS takings
FROM numbered GROUP BY taxi_id, shift"""

_DISTINCT_TRIPS = "SELECT DISTINCT * EXCLUDE (source_file) FROM taxi_trips"

# Every quarter hour in which a taxi is busy is listed, then the changes in their number are kept.
BUSY_TAXIS = f"""
WITH rides AS (
  SELECT taxi_id, {typed_ts('trip_start_timestamp')} AS s, {typed_ts('trip_end_timestamp')} AS e FROM taxi_trips
), busy AS (
  SELECT DISTINCT taxi_id, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, s), time_bucket(INTERVAL 15 MINUTE, e),
                                                  INTERVAL 15 MINUTE)) AS q
  FROM rides WHERE taxi_id IS NOT NULL AND e >= s
), counts AS (SELECT q, count(*) AS n FROM busy GROUP BY q
), steps AS (
  SELECT * FROM counts UNION ALL
  SELECT q + INTERVAL 15 MINUTE, 0 FROM counts WHERE q + INTERVAL 15 MINUTE NOT IN (SELECT q FROM counts)
)
SELECT q AS quarter_hour, n::BIGINT AS busy_taxis
FROM (SELECT *, lag(n, 1, 0) OVER (ORDER BY q) AS earlier FROM steps) WHERE n <> earlier"""

# Every trip is joined with all later starts of its taxi.
WAITS_AFTER_DROPOFF = f"""
WITH trips AS (
  SELECT row_number() OVER () AS id, taxi_id, {typed_ts('trip_start_timestamp')} AS s, {typed_ts('trip_end_timestamp')} AS e,
         {typed_int('dropoff_community_area')} AS area
  FROM ({_DISTINCT_TRIPS})
), kept AS (SELECT * FROM trips WHERE taxi_id IS NOT NULL AND e >= s
), waits AS (
  SELECT a.id, any_value(a.area) AS area, min(epoch(b.s) - epoch(a.e)) / 60 AS wait
  FROM kept a LEFT JOIN kept b ON a.taxi_id = b.taxi_id AND b.s >= a.e AND a.id <> b.id GROUP BY a.id
)
SELECT area AS dropoff_area, count(*)::BIGINT AS trips, count(*) FILTER (wait <= 480)::BIGINT AS followed,
       median(wait) FILTER (wait <= 480) AS median_wait_minutes
FROM waits GROUP BY area"""

MISSING_TRIP_DAYS = f"""
WITH starts AS (
  SELECT CAST({typed_ts('trip_start_timestamp')} AS DATE) AS day FROM ({_DISTINCT_TRIPS})
), days AS (
  SELECT g.day, count(s.day) AS trips
  FROM (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) AS DATE) AS day) g
  LEFT JOIN starts s ON s.day = g.day GROUP BY g.day
)
SELECT a.day, any_value(a.trips)::BIGINT AS trips, median(b.trips) AS usual_trips,
       any_value(a.trips) < 0.5 * median(b.trips) AS incomplete
FROM days a JOIN days b ON abs(a.day - b.day) IN (7, 14, 21, 28) GROUP BY a.day"""

REBILLED_TRIPS = f"""
WITH trips AS (
  SELECT taxi_id, {truncated('trip_seconds')} AS seconds, {lenient('trip_miles')} AS miles,
         {typed_ts('trip_start_timestamp')} AS s, payment_type, {lenient('trip_total')} AS amount
  FROM ({_DISTINCT_TRIPS})
), kept AS (
  SELECT *, CASE WHEN payment_type = 'Cash' AND miles > 1 AND seconds > 60 AND isfinite(amount) THEN amount END AS cash
  FROM trips WHERE taxi_id IS NOT NULL AND s IS NOT NULL AND seconds > 0 AND miles > 0 AND isfinite(miles)
), opened AS (
  SELECT *, s - lag(s) OVER w > INTERVAL 15 MINUTE AS opens FROM kept WINDOW w AS (PARTITION BY taxi_id, seconds, miles ORDER BY s)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY taxi_id, seconds, miles ORDER BY s RANGE UNBOUNDED PRECEDING) AS journey FROM opened
)
SELECT taxi_id, seconds, miles, min(s) AS first_start, max(s) AS last_start, count(*)::BIGINT AS versions,
       CASE WHEN count(cash) > 1 THEN sum(cash) - max(cash) ELSE 0 END AS cash_excess
FROM numbered GROUP BY taxi_id, seconds, miles, coalesce(journey, 0) HAVING count(*) > 1"""
