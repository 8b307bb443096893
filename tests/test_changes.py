"""Tables kept current by change sets: database imports and yearly means."""

import uuid
from collections import defaultdict

import pytest

from tallyspark.plans import weather_updates

TYPES = {"id": "BIGINT", "symbol": "VARCHAR(9)", "open_price": "REAL", "version": "BIGINT"}


def weather_line(year, tenths, quality="1"):
    return f"{'0' * 4}722950{'23174'}{year}01010000".ljust(87) + f"{tenths:+05d}{quality}"


def test_means_follow_replaced_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(weather_updates, "MERGE_AFTER", 2)
    deliveries = [
        {"a": [(1990, 10), (1991, 20), (1990, 9999)], "b": [(1990, 35)]},
        {"b": [(1991, -7)], "c": [(1990, 0)]},
        {"b": [(1991, -7)]},
        {"a": [(1990, 9999)], "c": [(1992, 5), (1992, 6)]},
    ]
    files = {}
    for delivery in deliveries:
        rows = [(name, i, weather_line(*reading)) for name, lines in delivery.items() for i, reading in enumerate(lines)]
        lines = spark.createDataFrame(rows + rows[:1], "source_file string, line_no int, line string")
        weather_updates.deliver_weather_files(lines, f"{scratch_dir}/means")
        files |= delivery
        years = defaultdict(list)
        for readings in files.values():
            for year, tenths in readings:
                if tenths != 9999:
                    years[year].append(tenths)
        found = {r.year: (r.n, r.mean) for r in weather_updates.current_yearly_means(spark, f"{scratch_dir}/means").collect()}
        assert found == {year: (len(t), pytest.approx(sum(t) / 10 / len(t))) for year, t in years.items()}
