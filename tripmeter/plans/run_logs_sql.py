"""DuckDB SQL that states the results of the run-log jobs, over a view named ``run_logs``."""

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _timing(label: str) -> str:
    escaped = label.replace(".", r"\.")
    return (
        f"TRY_CAST(nullif(regexp_extract(content, '(?s)^.*?{escaped}[ \\t]*({_NUMBER})?', 1), '') AS DOUBLE)"
    )


_CORES = (
    "CASE WHEN strpos(content, 'local[') > 0 AND strpos(substr(content, strpos(content, 'local[') + 6), ']') > 1 "
    "THEN substr(substr(content, strpos(content, 'local[') + 6), 1, "
    "strpos(substr(content, strpos(content, 'local[') + 6), ']') - 1) END"
)
_MEMORY = r"""nullif(regexp_extract(content, '\(\s*u?''spark\.driver\.memory''\s*,\s*u?''([^'']*)''\s*\)', 1), '')"""

RUN_TABLE = f"""
SELECT file_name AS file, {_CORES} AS cores, {_MEMORY} AS driver_memory,
       {_timing('Total time:')} AS total_seconds
FROM run_logs"""

EXTRACT_CORES = f"SELECT file, cores FROM ({RUN_TABLE})"
EXTRACT_DRIVER_MEMORY = f"SELECT file, driver_memory FROM ({RUN_TABLE})"
EXTRACT_TOTAL_SECONDS = f"SELECT file, total_seconds FROM ({RUN_TABLE})"

RUN_TIMING_BREAKDOWN = f"""
SELECT file_name AS file, {_timing('Dataframe load time:')} AS load_seconds,
       {_timing('RDD.count time:')} AS count_seconds, {_timing('RDD Calculation time:')} AS calc_seconds,
       {_timing('Total time:')} AS total_seconds
FROM run_logs"""

CONFIG_SWEEP_SUMMARY = f"""
SELECT cores, driver_memory, count(*)::BIGINT AS runs, avg(total_seconds) AS mean_seconds,
       min(total_seconds) AS min_seconds, max(total_seconds) AS max_seconds,
       stddev_samp(total_seconds) AS stddev_seconds
FROM ({RUN_TABLE})
WHERE cores IS NOT NULL AND driver_memory IS NOT NULL AND total_seconds IS NOT NULL
GROUP BY ALL"""

CORE_SPEEDUP = f"""
SELECT s.driver_memory, s.cores, s.mean_seconds, o.mean_seconds / s.mean_seconds AS speedup
FROM ({CONFIG_SWEEP_SUMMARY}) s JOIN ({CONFIG_SWEEP_SUMMARY}) o
  ON o.driver_memory = s.driver_memory AND o.cores = '1'
WHERE s.cores IN ('*', '4', '2', '1')"""

SLOW_RUN_OUTLIERS = f"""
SELECT r.file, r.cores, r.driver_memory, r.total_seconds, m.cell_median
FROM ({RUN_TABLE}) r JOIN (
  SELECT cores, driver_memory, median(total_seconds) AS cell_median FROM ({RUN_TABLE})
  WHERE cores IS NOT NULL AND driver_memory IS NOT NULL AND total_seconds IS NOT NULL GROUP BY ALL) m
  ON r.cores = m.cores AND r.driver_memory = m.driver_memory
WHERE r.total_seconds > 2 * m.cell_median"""

SWEEP_GRID_COUNTS = f"""
WITH grid AS (
  SELECT c AS cores, m AS driver_memory FROM (VALUES ('*'), ('4'), ('2'), ('1')) a(c),
       (VALUES ('500m'), ('1g'), ('2g'), ('4g'), ('8g'), ('16g')) b(m)
), runs AS (SELECT * FROM ({RUN_TABLE}))
SELECT g.cores, g.driver_memory,
       (SELECT count(*) FROM runs r WHERE r.cores = g.cores AND r.driver_memory = g.driver_memory)::BIGINT AS runs,
       (SELECT count(total_seconds) FROM runs r WHERE r.cores = g.cores AND r.driver_memory = g.driver_memory)::BIGINT AS timed_runs
FROM grid g
UNION ALL
SELECT NULL, NULL, count(*)::BIGINT, count(total_seconds)::BIGINT FROM runs r
WHERE NOT (coalesce(r.cores IN ('*', '4', '2', '1'), false)
           AND coalesce(r.driver_memory IN ('500m', '1g', '2g', '4g', '8g', '16g'), false))"""

_BESIDE_MEDIAN = f"""
SELECT r.file, r.total_seconds > 2 * m.cell_median AS slow,
       CASE WHEN m.cell_median <> 0 THEN r.total_seconds / m.cell_median END AS relative_time
FROM ({RUN_TABLE}) r JOIN (
  SELECT cores, driver_memory, median(total_seconds) AS cell_median FROM ({RUN_TABLE})
  WHERE cores IS NOT NULL AND driver_memory IS NOT NULL AND total_seconds IS NOT NULL GROUP BY ALL) m
  ON r.cores = m.cores AND r.driver_memory = m.driver_memory
WHERE r.total_seconds IS NOT NULL"""

RUN_TIME_BY_FILE_DELAY = f"""
SELECT CASE WHEN regexp_full_match(file_name, '[0-9]{{1,12}}\\.log')
       THEN floor((epoch_us(file_mtime) - TRY_CAST(regexp_extract(file_name, '^[0-9]+') AS BIGINT) * 1000000)
                  / 86400000000.0)::BIGINT END AS delay_days,
       count(*)::BIGINT AS runs, count(*) FILTER (slow)::BIGINT AS slow_runs, avg(relative_time) AS mean_relative_time
FROM ({_BESIDE_MEDIAN}) b JOIN run_logs ON file = file_name GROUP BY ALL"""

_CONFIG_LINE = r"regexp_extract(content, '(?m)^Config:([^\r\n]*)', 1)"
_HOST_PAIR = r"\(\s*u?''spark\.driver\.host''\s*,\s*u?''([^'']*)''\s*\)"

RUN_TIME_BY_HOST = f"""
SELECT regexp_extract_all({_CONFIG_LINE}, '{_HOST_PAIR}', 1)[1] AS host,
       count(*)::BIGINT AS runs, count(*) FILTER (slow)::BIGINT AS slow_runs,
       median(relative_time) AS median_relative_time
FROM ({_BESIDE_MEDIAN}) b JOIN run_logs ON file = file_name GROUP BY ALL"""

RUN_TIME_CHANGES = f"""
WITH runs AS (
  SELECT TRY_CAST(regexp_extract(file, '^([0-9]{{1,11}})\\.log$', 1) AS BIGINT) // 86400 AS ran, relative_time
  FROM ({_BESIDE_MEDIAN}) WHERE relative_time IS NOT NULL
), days AS (SELECT DISTINCT ran AS day FROM runs WHERE ran IS NOT NULL
), medians AS (
  SELECT day, median(relative_time) FILTER (ran < day) AS before, median(relative_time) FILTER (ran >= day) AS after
  FROM days JOIN runs ON ran BETWEEN day - 14 AND day + 13 GROUP BY day
), sized AS (
  SELECT *, nullif(after, 0) / nullif(before, 0) AS change, greatest(change, 1 / change) AS size FROM medians
)
SELECT DATE '1970-01-01' + day::INTEGER AS day, before, after, change,
       coalesce(size > 1.1, false) AND NOT EXISTS (
         SELECT 1 FROM sized o WHERE o.day <> s.day AND abs(o.day - s.day) < 14
         AND (o.size > s.size OR o.size = s.size AND o.day < s.day)) AS changed
FROM sized s"""

# Every run is compared with every run of the other setting.
SETTING_COMPARISONS = f"""
WITH runs AS (
  SELECT cores, driver_memory, total_seconds AS t FROM ({RUN_TABLE})
  WHERE cores IS NOT NULL AND driver_memory IS NOT NULL AND total_seconds IS NOT NULL
), sizes AS (SELECT cores, driver_memory, count(*)::BIGINT AS n FROM runs GROUP BY ALL
), shares AS (
  SELECT a.cores, a.driver_memory, b.cores AS other_cores, b.driver_memory AS other_driver_memory,
         avg(CASE WHEN a.t < b.t THEN 1.0 WHEN a.t = b.t THEN 0.5 ELSE 0.0 END) AS faster_share
  FROM runs a JOIN runs b ON (a.cores = b.cores) <> (a.driver_memory = b.driver_memory) GROUP BY ALL
)
SELECT s.cores, s.driver_memory, other_cores, other_driver_memory, a.n AS runs, b.n AS other_runs, faster_share
FROM shares s JOIN sizes a ON a.cores = s.cores AND a.driver_memory = s.driver_memory
              JOIN sizes b ON b.cores = other_cores AND b.driver_memory = other_driver_memory"""
