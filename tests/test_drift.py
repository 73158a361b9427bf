import math

from pledgescope.operators.drift import feature_drift


def test_worked_cases(spark):
    schema = "place string, goal double"
    old = spark.createDataFrame([("a", float(i)) for i in range(-4, 6)] + [(None, None), ("", math.nan)], schema)
    same = {r.feature: r for r in feature_drift(old, old, ["place"], ["goal"]).collect()}
    assert same["place"][1:] == (12, 12, 0.0) and same["goal"][1:] == (10, 10, 0.0)
    # All new goals lie above the old ones, in the last tenth; all new places are unseen.
    new = spark.createDataFrame([("b", 99.0)] * 4, schema)
    moved = {r.feature: r.drift for r in feature_drift(old, new, ["place"], ["goal"]).collect()}
    least = 0.0001
    assert math.isclose(moved["goal"], 0.9 * math.log(10) + 9 * (least - 0.1) * math.log(least / 0.1))
    assert math.isclose(moved["place"], (1 - least) * math.log(1 / least) + sum(
        (least - h) * math.log(least / h) for h in (10 / 12, 2 / 12)))
    none = feature_drift(old, new.limit(0), ["place"], ["goal"]).collect()
    assert {(r.feature, r.old_values, r.new_values, r.drift) for r in none} == {("place", 12, 0, None), ("goal", 10, 0, None)}
    assert feature_drift(old.limit(0), new.limit(0), ["place"], ["goal"]).filter("drift IS NULL").count() == 2
