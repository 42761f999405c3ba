"""DuckDB SQL that states the results of the feed jobs, over a view named ``trip_csv_lines``."""

from tripmeter.schema import TRIP_FIELDS

_SHARED = TRIP_FIELDS[1:15]


def _field(name: str, at: str) -> str:
    """One of a line's ``fields`` by its place: enclosing quotes off, doubled quotes undone, null if empty."""
    raw = f"fields[{at}]"
    inner = f"replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"')"
    value = f"CASE WHEN length({raw}) > 1 AND {raw} LIKE '\"%\"' THEN {inner} ELSE {raw} END"
    return f"nullif({value}, '') AS {name}"


# Commas between quotes are hidden while a line is split.
_FIELDS = """
SELECT file_name, line_no, list_transform(string_split(hidden, ','), lambda x: replace(x, chr(1), ',')) AS fields
FROM (SELECT file_name, line_no, array_to_string(list_transform(string_split(text, '"'),
             lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '"') AS hidden
      FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM trip_csv_lines WHERE line_no > 1)
      WHERE len(string_split(text, '"')) % 2 = 1)"""

_RECORDS = ", ".join(_field(name, f"19 * (position - 1) + {i}") for i, name in enumerate(TRIP_FIELDS, 1))

RECOVERED_FEED_TRIPS = f"""
WITH lines AS (
  SELECT *, len(fields) AS n,
         CASE WHEN n BETWEEN 15 AND 19 THEN 'cut' WHEN n BETWEEN 21 AND 28 THEN 'extra'
              WHEN n >= 39 AND n % 19 = 1 THEN 'glued' WHEN n = 20 THEN 'good' END AS kind
  FROM ({_FIELDS})
), records AS (
  SELECT file_name, line_no, kind, position, records, {_RECORDS}
  FROM (SELECT *, CASE WHEN kind = 'glued' THEN n // 19 ELSE 1 END AS records, unnest(range(1, records + 1)) AS position
        FROM lines WHERE kind IS NOT NULL)
)
SELECT file_name, line_no, position::INTEGER AS position, kind, CASE WHEN position = 1 THEN taxi_id END AS taxi_id,
       {", ".join(TRIP_FIELDS[1:-1])}, CASE WHEN position = records THEN dropoff_longitude END AS dropoff_longitude,
       ({", ".join(f"coalesce({name}, '')" for name in _SHARED)}) IN
       (SELECT ({", ".join(f"coalesce({name}, '')" for name in _SHARED)}) FROM records WHERE kind = 'good') AS also_delivered
FROM records WHERE kind <> 'good'"""
