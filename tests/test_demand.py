"""Peaks and pairings against plain sweeps over the same rides, with rows made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from farelens.functions.recode import PROVIDER_NAMES
from farelens.operators import ranking
from farelens.plans import demand

DAY = 86_400_000_000
FLEETS = {"yellow_2009": ("yellow", "Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"), "yellow_2011": ("yellow", "pickup_datetime", "dropoff_datetime"),
          "yellow_trips": ("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime"), "green_2015": ("green", "lpep_pickup_datetime", "Lpep_dropoff_datetime"),
          "green_trips": ("green", "lpep_pickup_datetime", "lpep_dropoff_datetime"), "fhv_trips": ("for_hire", "pickup_datetime", "dropoff_datetime")}


def swept_peaks(trips):
    """The same by going through all moments in order."""
    changes = Counter()
    for begin, end in trips:
        changes[begin] += 1
        changes[end] -= 1
        for day in range(begin // DAY + 1, (end - 1) // DAY + 1):
            changes[day * DAY] += 0
    now, peaks = 0, {}
    for at in sorted(changes):
        now += changes[at]
        if now > peaks.get(at // DAY, (0, 0))[0]:
            peaks[at // DAY] = now, at
    return peaks


@pytest.mark.parametrize("bucket", [1_000_000, 100])
def test_peaks_match_a_sweep(spark, odd, monkeypatch, bucket):
    monkeypatch.setattr(ranking, "VALUES_PER_BUCKET", bucket)
    trips = defaultdict(list)
    for table, (fleet, pickup, dropoff) in FLEETS.items():
        rows = spark.read.parquet(f"{odd}/{table}.parquet").distinct().selectExpr(f"unix_micros({pickup})", f"unix_micros({dropoff})").collect()
        trips[fleet] += [(a, b) for a, b in rows if b is not None and b > a]
    found = demand.peak_trips_under_way(spark, odd).selectExpr("fleet", "unix_date(day)", "peak", "unix_micros(peak_at)").collect()
    expected = {(fleet, day, peak, at) for fleet, spans in trips.items() for day, (peak, at) in swept_peaks(spans).items()}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def most_pairs(times, most):
    """Pair each ride with the next one if it can, from the first on."""
    times, pairs, i = sorted(times), 0, 0
    while i + 1 < len(times):
        fits = times[i + 1] - times[i] <= most
        pairs += fits
        i += 1 + fits
    return pairs


def test_pairs_match_pairing_in_order(spark, tmp_path):
    rng, start = random.Random(8), dt.datetime(2019, 6, 3, 23, 0, tzinfo=dt.timezone.utc)
    rides = [(rng.choice(["HV0003", "HV0005", "HV0003 ", None]), "B1", start + dt.timedelta(seconds=20 * rng.randrange(900)), None,
              rng.choice([161, 161, 7, 264]), rng.choice([161, 3, 265]), rng.choice([1, 0, None])) for _ in range(1500)]
    schema = ("hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp, dropoff_datetime timestamp, "
              "PULocationID int, DOLocationID int, SR_Flag int")
    spark.createDataFrame(rides + rides[:40], schema).write.parquet(f"{tmp_path}/fhv_trips.parquet")
    routes, totals = defaultdict(list), Counter()
    for code, _, at, _, pickup, dropoff, flag in set(rides):
        key = PROVIDER_NAMES.get(code, code), pickup
        totals[key, "rides"] += 1
        totals[key, "requested"] += flag == 1
        if not {pickup, dropoff} & {264, 265}:
            routes[key, dropoff].append(at.timestamp())
    for (key, _), times in routes.items():
        totals[key, "pairs"] += most_pairs(times, 300)
    found = demand.shared_ride_potential(spark, str(tmp_path)).collect()
    assert len(found) == len({key for key, _ in totals})
    for row in found:
        assert [row.rides, row.requested, row.pairs] == [totals[(row.provider, row.PULocationID), c] for c in ("rides", "requested", "pairs")]
        assert row.saved_share == row.pairs / row.rides <= 0.5
