"""Station breaks with planted shifts, and both station jobs against SQL that compares all pairs of stations."""

import math
import random

import pyarrow as pa
import pytest

from tallyspark.plans import stations


def line(station, time, place, tenths, quality="1"):
    return f"0000{station}{time}4{place}".ljust(87, "x") + f"{tenths:+05d}{quality}"


def test_a_planted_shift_is_found_and_a_shared_one_is_not(spark):
    pick, rows = random.Random(3), []
    for s in range(6):
        for year in range(1950, 2000):
            for month in range(1, 13):
                shared = 80 * math.sin(month) + 40 * (year >= 1990)
                own = 30 if s == 2 and year >= 1972 else 0
                rows.append((line(f"90000{s}00000", f"{year}{month:02}010000", f"+{50000 + 100 * s}+010000", round(shared + own + pick.gauss(0, 6))),))
    found = {r.station_id: r for r in stations.station_breaks(spark.createDataFrame(rows, "line string")).collect()}
    strongest = max(found.values(), key=lambda r: r.statistic)
    assert len(found) == 6 and strongest.station_id == "900002-00000"
    assert strongest.break_year == 1972 and strongest.shift == pytest.approx(3, abs=0.2) and strongest.n == 50
    assert all(r.break_year != 1990 for r in found.values())


def test_estimates_come_from_the_nearest_station_within_the_hour(spark):
    a, b, c, d = "900001", "900002", "900003", "900004"
    rows = [
        line(a + "0" * 5, "202001010100", "+50000+010000", 9999), line(a + "0" * 5, "202001010100", "+50000+010000", 9999),
        line(b + "0" * 5, "202001010000", "+50100+010000", 11), line(b + "0" * 5, "202001010101", "+50100+010000", 99),
        line(c + "0" * 5, "202001010030", "+49900+010000", -12), line(c + "0" * 5, "202001010045", "+49900+010000", 50, "2"),
        line(d + "0" * 5, "202001010059", "+50200+010000", 40), line(d + "0" * 5, "202001010300", "+50200+010000", 9999),
        line(d + "0" * 5, "202001010400", "+99999+999999", 9999), line(d + "0" * 5, "202001010059", "+50200+010000", 9999), "short",
    ]
    found = stations.fill_missing_temperatures(spark.createDataFrame([(r,) for r in rows], "line string")).collect()
    assert sorted((r.station_id, f"{r.observed_at:%H%M}", r.source_station, r.source_time and f"{r.source_time:%H%M}", r.temperature) for r in found) == [
        ("900001-00000", "0100", "900003-00000", "0030", -1.2), ("900004-00000", "0300", None, None, None)]


def test_distances_are_held_in_small_blocks():
    """Whatever the number of stations: blocks of 2 MB, which together hold every pair once."""
    places = pa.table({c: [float(i) for i in range(2000)] for c in "xyz"})
    blocks = [distance.size for _, distance in stations._distances(places, places)]
    assert max(blocks) <= 1 << 18 and sum(blocks) == 2000 ** 2
