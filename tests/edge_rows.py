"""Small hand-made trip files with one edge case per row.

Totals are powers of two, so a wrong sum points at the wrong row. All values are made up for the
tests.
"""

import os

from tripmeter.schema import TRIP_FIELDS, TRIP_HEADER

# id, start, end, seconds, miles, total, payment, width (fields on the line), purpose
EDGE_ROWS = [
    ("1", "2016-1-5 08:00:00", "2016-1-5 08:15:00", "600", "2.5", "1.00", "Cash", 20, "plain match"),
    ("2", "2016-1-6 08:00:00", "2016-1-6 08:15:00", "61", "1.01", "2.00", "Cash", 20, "just above both bounds"),
    ("3", "2016-1-7 08:00:00", "2016-1-7 08:15:00", "60", "5.0", "4.00", "Cash", 20, "seconds on the bound"),
    ("4", "2016-1-8 08:00:00", "2016-1-8 08:15:00", "600", "1.0", "8.00", "Cash", 20, "miles on the bound"),
    ("5", "2016-1-9 08:00:00", "2016-1-9 08:15:00", "600", "2.0", "16.00", "Credit Card", 20, "other payment"),
    ("6", "2016-1-10 08:00:00", "2016-1-10 08:15:00", "600", "2.0", "32.00", "cash", 20, "case matters"),
    ("7", "2016-2-1 08:00:00", "2016-2-1 08:15:00", "600", "2.0", "64.00", "Cash Voucher", 20, "substring"),
    ("8", "2016-3-1 08:00:00", "2016-3-1 08:15:00", "60.5", "2.0", "128.00", "Cash", 20, "fractional seconds"),
    ("9", "2016-4-1 08:00:00", "2016-4-1 08:15:00", "120.0", "2.0", "256.00", "Cash", 20, "integer as decimal"),
    ("10", "2016-5-1 08:00:00", "2016-5-1 08:15:00", "600", "2.0", "", "Cash", 20, "only total missing"),
    ("11", "2016-6-1 08:00:00", "2016-6-1 08:15:00", "", "2.0", "512.00", "Cash", 20, "missing seconds"),
    ("12", "2016-6-2 08:00:00", "2016-6-2 08:15:00", "600", "n/a", "1024.00", "Cash", 20, "junk miles"),
    ("13", "2016-6-3 08:00:00", "2016-6-3 08:15:00", "600", "2.0", "2048.00", "", 20, "missing payment"),
    ("14", "2016-10-31 23:45:00", "2016-11-1 00:00:00", "900", "3.0", "4096.00", "Cash", 20, "start month decides"),
    ("15", "2017-01-02 08:00:00", "", "600", "2.0", "8192.00", "Cash", 20, "other year; padded; no end"),
    ("16", "", "2016-9-1 08:15:00", "30", "2.0", "16384.00", "Cash", 20, "no start, filtered out first"),
    ("17", "2016-7-1 08:00:00", "2016-7-1 08:15:00", "600", "2.0", "32768.00", "Cash", 15, "too few fields"),
    ("18", "2016-8-1 08:00:00", "2016-8-1 08:15:00", "600", "2.0", "65536.00", "Cash", 21, "too many fields"),
]
BAD_START_CASH = ("19", "junk", "2016-9-1 08:15:00", "600", "2.0", "0.50", "Cash", 20, "bad start, cash")
NO_START_CREDIT = ("20", "", "2016-9-1 08:15:00", "600", "2.0", "0.25", "Credit Card", 20, "no start, credit")
NAN_MILES = ("21", "2016-11-5 08:00:00", "2016-11-5 08:15:00", "600", "NaN", "131072.00", "Cash", 20, "NaN miles")


def csv_line(row) -> str:
    taxi_id, start, end, secs, miles, total, payment, width, _ = row
    fields = [""] * 20
    fields[0], fields[1], fields[2], fields[3], fields[4] = taxi_id, start, end, secs, miles
    fields[13], fields[14] = total, payment
    fields = (fields + [""])[:width] if width > 20 else fields[:width]
    return ",".join(fields)


def write_trip_file(folder: str, name: str, rows) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as out:
        out.write(TRIP_HEADER + "\n")
        for row in rows:
            out.write(csv_line(row) + "\n")
    return path


assert len(TRIP_FIELDS) == 20
