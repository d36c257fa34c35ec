"""Equipment imputation learns from behaviour when behaviour carries the type."""

from __future__ import annotations

from skyloom.plans import imputation
from skyloom.plans.day import FlightDay
from tests.days import T, payload, write_day


def test_imputation_beats_majority_on_separable_flights(spark, tmp_path):
    # Made up for the test: light aircraft fly low and slow, airliners high and fast.
    values, registry, n = [], [], 0
    for i in range(60):
        icao = f"B{i:05d}"
        light = i % 3 == 0
        alt, spd = (3000 + 10 * i, 110 + i % 7) if light else (35000 + 10 * i, 450 + i % 9)
        for k in range(6):
            n += 1
            values.append(payload(n, icao, T + n, 3, altitude=str(alt + k), lat="30.0", lon="-97.0"))
            n += 1
            values.append(payload(n, icao, T + n, 4, speed=str(spd + k)))
        equipment = None if i >= 54 else ("C172" if light else "B738")
        registry.append((icao, f"N{i}", equipment))
    folder = write_day(str(tmp_path / "imp"), values, registry=registry)
    acc = imputation.held_out_accuracy(spark, folder).first()
    assert acc["test_aircraft"] > 0 and acc["accuracy"] >= 0.9 > acc["majority_accuracy"]
    predicted = {r["icao"]: r["predicted_equipment"] for r in imputation.equipment_imputation(spark, folder).collect()}
    assert set(predicted) == {f"B{i:05d}" for i in range(54, 60)}
    assert predicted["B00054"] == "C172" and predicted["B00055"] == "B738"


def test_features_are_kept_for_the_passes_of_the_training(spark, sf_small):
    assert imputation.labelled_aircraft(FlightDay(spark, sf_small)).is_cached
