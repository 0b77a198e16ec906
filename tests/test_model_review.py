"""The model is compared with the rules at no more false alarms than theirs."""

import random

from fraudlens.plans import model_review


def test_cutoff_equals_trying_every_probability(spark):
    dice = random.Random(3)
    rows = [(dice.choice([0.5, 0.5001, 0.5002, 0.7, 1.0, dice.random()]), dice.random() < 0.4) for _ in range(60)]
    scored = spark.createDataFrame(rows, "probability double, is_fraud boolean").persist()
    for alarms in (0, 1, 9, 20, 60):
        fits = [p for p, _ in rows if sum(q >= p and not fraud for q, fraud in rows) <= alarms]
        assert model_review.cutoff_for_alarms(scored, alarms) == min(fits, default=None)
