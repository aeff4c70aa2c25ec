"""Results stay whole and exact on skewed input.

The lines and records are made up for the test: one phone holds a third
of all lines, one file is loaded three times, and one record is delivered
many times over.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from logtally.operators import parsing, records, traffic


def test_hot_phone_and_reloaded_file(spark):
    rows = []
    for f in range(30):
        for i in range(40):
            phone = "13700000000" if (f * 40 + i) % 3 == 0 else f"1380000{f:02d}{i:02d}"
            rows.append((f"/p/f{f:02d}.log", i + 1, f"{i}\t{phone}\ta\tb\tc\td\t{i + 1}\t{2 * i}\t200"))
    reloaded = [r for r in rows if r[0] == "/p/f07.log"] * 2
    df = spark.createDataFrame(rows + reloaded, "path string, line_no bigint, line string").repartition(7)
    parsed = parsing.parse_flow_lines(df, columns=["phone", "upload", "download"])
    got = {r.phone: (r.upload, r.download) for r in traffic.traffic_totals(parsed.records).collect()}

    expected = defaultdict(lambda: [0, 0])
    for _, i, line in rows:
        fields = line.split("\t")
        expected[fields[1]][0] += int(fields[6])
        expected[fields[1]][1] += int(fields[7])
    assert got == {k: tuple(v) for k, v in expected.items()}
    assert sum(1 for r in rows if "13700000000" in r[2]) == len(rows) // 3


def test_record_delivered_many_times(spark):
    base = [(1, 5, "2026-12-01 00:00:00")] * 3000 + [(1, 6, "2026-12-01 01:00:00")] * 500
    others = [(i, i, "2026-12-01 00:00:00") for i in range(2, 200)]
    df = (spark.createDataFrame(base + others, "record_id bigint, upload bigint, arrived string")
          .withColumn("arrived", F.col("arrived").cast("timestamp")).repartition(9))
    current = {r.record_id: r.upload for r in records.current_versions(df, ["upload", "arrived"]).collect()}
    first = {r.record_id: r.upload for r in records.first_deliveries(df, ["upload", "arrived"]).collect()}
    assert current[1] == 6 and first[1] == 5
    assert len(current) == 199 and all(current[i] == i for i in range(2, 200))
    assert records.drop_repeated_deliveries(df).count() == 200


def _python_sessions(events, gap):
    out = []
    for key in sorted({k for k, _, _ in events}):
        times = sorted((t, v) for k, t, v in events if k == key)
        start, last, n, total = times[0][0], times[0][0], 1, times[0][1]
        for t, v in times[1:]:
            if t - last <= gap:
                last, n, total = t, n + 1, total + v
            else:
                out.append((key, start, last, n, total))
                start, last, n, total = t, t, 1, v
        out.append((key, start, last, n, total))
    return sorted(out)


def test_sessions_cross_blocks_and_split_hot_keys(spark):
    import random
    from datetime import datetime, timedelta, timezone

    from logtally.operators.sessions import sessions

    # Made-up events: a busy key with a long chain and exact-gap neighbours,
    # and quiet keys with scattered events.
    rng = random.Random(7)
    t0 = datetime(2026, 12, 1, tzinfo=timezone.utc)
    gap = timedelta(minutes=30)
    events = [("hot", t0 + timedelta(minutes=20 * i), i) for i in range(60)]
    events += [("hot", t0 + timedelta(hours=30), 1), ("hot", t0 + timedelta(hours=30, minutes=30), 1)]
    events += [("hot", t0 + timedelta(hours=31, microseconds=1), 1)]
    events += [(f"k{j}", t0 + timedelta(minutes=rng.randrange(0, 3000)), 1) for j in range(5) for _ in range(40)]
    df = spark.createDataFrame(events, "phone string, t timestamp, v bigint")
    got = sessions(df, "phone", "t", int(gap.total_seconds()) * 1_000_000, ["v"], block_micros=7 * 60 * 1_000_000)
    rows = sorted((r.phone, r.first.replace(tzinfo=timezone.utc), r.last.replace(tzinfo=timezone.utc),
                   r.records, r.v) for r in got.collect())
    assert rows == _python_sessions(events, gap)
