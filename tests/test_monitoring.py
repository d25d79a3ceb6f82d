import datetime
import os
import random

import pytest
from pyspark.sql import functions as F
from parkwatch.operators.tracks import drone_track

LOG = "seq long, droneId string, arrival_ms long, delivered_ms long"


def test_stays_equal_a_plain_walk_along_each_track(spark):
    rng = random.Random(5)
    rows, want = [], []
    for drone in ("7", "8", ""):
        walk = sorted((rng.randrange(0, 40_000, 50), rng.randrange(10**6)) for _ in range(300))
        place, stays = "a", []
        for moment, seq in walk:
            place = place if rng.random() < 0.8 else rng.choice("abc")
            code = rng.choice([None, "", "21"])
            when = datetime.datetime(2024, 2, 29, 20) + datetime.timedelta(seconds=moment)
            zone, hours = rng.choice([("UTC", 0), ("CET", 1), ("CEST", 2), ("EST", -5)])
            text = (when + datetime.timedelta(hours=hours)).strftime(f"%a %b %d %H:%M:%S {zone} %Y")
            rows.append((seq, place, text, drone, code))
            epoch = int(when.replace(tzinfo=datetime.timezone.utc).timestamp())
            if not stays or stays[-1][2] != place:
                stays.append([drone, seq, place, epoch, epoch, 0, 0])
            stays[-1][4] = epoch
            stays[-1][5] += 1
            stays[-1][6] += code is not None
        want += map(tuple, stays)
    odd = ["05/03/2017", "Fri Feb 30 10:00:00 UTC 2024", "Fri Mar 01 24:00:00 UTC 2024", "Fri Mar 01 10:00:00 PST 2024"]
    rows += [(-i, "z", time, "7", None) for i, time in enumerate(odd)]
    table = spark.createDataFrame(rows, "seq long, location string, time string, droneId string, violationCode string")
    assert sorted(map(tuple, drone_track(table).collect())) == sorted(want)
    assert drone_track(table.limit(0)).count() == 0
