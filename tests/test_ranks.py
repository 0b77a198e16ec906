import random
from collections import defaultdict

from fraudlens.operators.ranks import nearest_ranks


def test_ranks_equal_those_of_sorted_groups(spark):
    rng = random.Random(9)
    rows = [(rng.choice("aaaab"), rng.randrange(-50, 400)) for _ in range(700)] + [("one", 5), ("two", 3), ("two", 8), *[("same", 7)] * 20]
    groups = defaultdict(list)
    for name, value in rows:
        groups[name].append(value)
    percents = {"first": 1, "median": 50, "p90": 90, "last": 100}
    want = {name: tuple(sorted(v)[-(-p * len(v) // 100) - 1] for p in percents.values()) for name, v in groups.items()}
    df = spark.createDataFrame(rows, "name_of_group string, value long")
    for width in (1, 30, 10_000):
        assert {r[0]: tuple(r)[1:] for r in nearest_ranks(df, ["name_of_group"], "value", percents, width).collect()} == want
