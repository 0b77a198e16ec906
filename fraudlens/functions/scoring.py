"""Column expressions of the rules, the score and its bands."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens import config as C

SCORE_TYPE = "decimal(5,4)"


@dataclass(frozen=True)
class Rule:
    """A fraud rule with its own weight, version and thresholds.

    ``condition`` turns the thresholds into the column that says whether the
    rule fired. A history rule names the flag that ``features.enrich`` computes
    for it under the same thresholds in ``flag``. Any rule a caller defines
    scores like the built-in ones.
    """

    name: str
    weight: str
    condition: Callable[[Mapping], Column]
    thresholds: Mapping = field(default_factory=dict)
    version: str = C.DEFAULT_RULE_VERSION
    flag: str | None = None

    def fired(self) -> Column:
        return F.coalesce(self.condition(self.thresholds), F.lit(False))

    def changed(self, weight: str | None = None, version: str | None = None, **thresholds) -> Rule:
        """This rule with another weight, version or some other thresholds."""
        unknown = set(thresholds) - set(self.thresholds)
        if unknown:
            raise ValueError(f"{self.name} has no threshold {sorted(unknown)}")
        return replace(self, weight=weight or self.weight, version=version or self.version,
                       thresholds={**self.thresholds, **thresholds})


def new_device_high_value(is_first_device: Column, usd: Column, min_usd=C.NEW_DEVICE_MIN_USD) -> Column:
    return F.coalesce(is_first_device & (usd > F.lit(min_usd)), F.lit(False))


def new_account_high_value(age_days: Column, usd: Column, max_age_days=C.NEW_ACCOUNT_MAX_AGE_DAYS,
                           min_usd=C.NEW_ACCOUNT_MIN_USD) -> Column:
    return F.coalesce((age_days < F.lit(max_age_days)) & (usd > F.lit(min_usd)), F.lit(False))


def cross_border(country: Column, recipient_country: Column) -> Column:
    """A non-null recipient country that differs from the sender's (null sender differs)."""
    return recipient_country.isNotNull() & ~recipient_country.eqNullSafe(country)


def core_rules() -> list[Rule]:
    """The three core rules over the standard column names."""
    weights = C.CORE_RULE_WEIGHTS
    return [
        Rule(C.RULE_NEW_DEVICE_HIGH_VALUE, weights[C.RULE_NEW_DEVICE_HIGH_VALUE],
             lambda t: new_device_high_value(F.col("is_first_device_txn"), F.col("amount_usd"), t["min_usd"]),
             {"min_usd": C.NEW_DEVICE_MIN_USD}),
        Rule(C.RULE_NEW_ACCOUNT_HIGH_VALUE, weights[C.RULE_NEW_ACCOUNT_HIGH_VALUE],
             lambda t: new_account_high_value(F.col("account_age_days"), F.col("amount_usd"), t["max_age_days"],
                                              t["min_usd"]),
             {"max_age_days": C.NEW_ACCOUNT_MAX_AGE_DAYS, "min_usd": C.NEW_ACCOUNT_MIN_USD}),
        Rule(C.RULE_CROSS_BORDER, weights[C.RULE_CROSS_BORDER],
             lambda t: cross_border(F.col("country_code"), F.col("recipient_country"))),
    ]


def history_rules() -> list[Rule]:
    """The five history rules over flag columns produced by the enrichment stage."""
    names = {C.RULE_VELOCITY: "velocity", C.RULE_AMOUNT_ANOMALY: "amount_anomaly",
             C.RULE_GEO_IMPOSSIBLE: "geo_impossible", C.RULE_SMALL_LARGE: "small_then_large",
             C.RULE_ACCOUNT_TAKEOVER: "account_takeover"}
    return [Rule(name, C.HISTORY_RULE_WEIGHTS[name], lambda t, flag=flag: F.col(flag), C.HISTORY_THRESHOLDS[flag],
                 flag=flag) for name, flag in names.items()]


def score_columns(rules: Sequence[Rule]) -> dict[str, Column]:
    """fraud_score (capped at 1) and rules_triggered (fired names in rule order)."""
    total = F.lit(0).cast(SCORE_TYPE)
    for rule in rules:
        total = total + F.when(rule.fired(), F.lit(rule.weight).cast(SCORE_TYPE)).otherwise(F.lit(0).cast(SCORE_TYPE))
    score = F.least(F.lit(1).cast(SCORE_TYPE), total).cast(SCORE_TYPE)
    names = F.array_compact(F.array(*[F.when(rule.fired(), F.lit(rule.name)) for rule in rules])).cast("array<string>")
    return {"fraud_score": score, "rules_triggered": names}


def risk_level(score: Column) -> Column:
    expr = None
    for bound, level, _ in C.SCORE_BANDS:
        cond = score < F.lit(bound).cast(SCORE_TYPE)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(C.TOP_BAND[0]))


def decision(score: Column) -> Column:
    expr = None
    for bound, _, action in C.SCORE_BANDS:
        cond = score < F.lit(bound).cast(SCORE_TYPE)
        expr = F.when(cond, F.lit(action)) if expr is None else expr.when(cond, F.lit(action))
    return expr.otherwise(F.lit(C.TOP_BAND[1]))
