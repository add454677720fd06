"""Late rows are found across the borders of tasks."""

import random
from datetime import date, timedelta

from kiln.plans.lateness import late_positions


def plain(rows):
    """Walk every file line by line."""
    late = set()
    for name in {r[0] for r in rows}:
        lines = sorted({(line, day) for file, line, day in rows if file == name and day})
        for i, (line, day) in enumerate(lines):
            near = [lines[j][1] for j in (i - 1, i + 1) if 0 <= j < len(lines)]
            if near and all((other - day).days >= 30 for other in near):
                late.add((name, line))
    return late


def test_late_rows_equal_a_plain_walk(spark):
    # Made-up deliveries: one file holds most rows, with long undated stretches, repeated rows and a file of one row.
    rng = random.Random(5)
    rows = [("one.csv", 2, date(2020, 1, 1)), ("none.csv", 2, None)]
    for name, size in (("big.csv", 900), ("small.csv", 40)):
        for line in range(2, size):
            dated = not 300 < line < 600 and rng.random() < 0.8
            rows.append((name, line, date(2024, 1, 1) + timedelta(days=rng.choice((0, 1, 29, 30, 31, 60, 90))) if dated else None))
    rows += rng.sample(rows, 200)
    found = late_positions(spark.createDataFrame(rows, "src_file string, src_line bigint, day date"), "day").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows) and len(found) > 50
