"""Rule-based distance metric recommendations from the fingerprint of a vector space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, struct, when

from basketspace.functions.columns import explode_rows, round_for_comparison
from basketspace.settings import METRICS, Thresholds

FINGERPRINT_SCHEMA = (
    "customers bigint, dimensions bigint, sparsity double, scale_variance double, "
    "binary_ratio double, max_correlation double"
)


@dataclass(frozen=True)
class MetricRule:
    """A rule that recommends ``metric`` when all ``statistics`` meet their thresholds."""

    metric: str
    statistics: tuple[str, ...]
    because: str


# Rules are evaluated in order; the first match wins.
METRIC_RULES = (
    MetricRule(
        "jaccard",
        ("sparsity", "binary_ratio"),
        "the data are rare yes-or-no flags, so overlap matters and shared zeros must not count",
    ),
    MetricRule(
        "cosine",
        ("sparsity",),
        "the data are rare amounts, so their direction says more than their size",
    ),
    MetricRule(
        "mahalanobis",
        ("max_correlation",),
        "features move together, and other metrics would count that signal twice",
    ),
    MetricRule(
        "manhattan",
        ("scale_variance",),
        "the scales are very unequal, and squaring would let the widest feature decide alone",
    ),
    MetricRule(
        "jaccard",
        ("binary_ratio",),
        "many features are yes-or-no flags, which are best compared by overlap",
    ),
    MetricRule(
        "euclidean",
        (),
        "the features are dense, alike in scale and only loosely related",
    ),
)


def advise(fingerprints: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``rule_no``, ``metric`` and ``reason`` to each fingerprint; nulls meet no threshold."""

    def build_recommendation(rule_no: int, rule: MetricRule) -> Column:
        reason = _format_reason(
            f"Use {rule.metric}: {rule.because}", rule.statistics, thresholds
        )
        fields = [lit(rule_no).alias("rule_no"), lit(rule.metric).alias("metric")]
        return when(
            _meets_thresholds(rule.statistics, thresholds), struct(*fields, reason)
        )

    advice = coalesce(
        *(
            build_recommendation(rule_no, rule)
            for rule_no, rule in enumerate(METRIC_RULES, start=1)
        )
    )
    return fingerprints.withColumn("advice", advice).select(
        *fingerprints.columns, "advice.*"
    )


def assess_metrics(
    fingerprints: DataFrame, key: str, thresholds: Thresholds
) -> DataFrame:
    """Return a ``verdict`` and ``reason`` for each fingerprint ``key`` and ``metric``.

    The verdict is ``recommended`` for the advised metric. Otherwise Euclidean is ``misled``, and
    Manhattan is ``zero_sensitive`` on sparse data. Any other metric is ``suitable`` if one of its
    rules matches (identified by ``rule_no``), and ``not_indicated`` if none does.
    """
    selected_rule_no = col("rule_no")

    def assess_metric(metric: str) -> dict[str, Column | str]:
        rules = {
            rule_no: rule
            for rule_no, rule in enumerate(METRIC_RULES, start=1)
            if rule.metric == metric
        }
        conditions = {
            rule_no: (
                _meets_thresholds(rule.statistics, thresholds)
                if rule.statistics
                else selected_rule_no == rule_no
            )
            for rule_no, rule in rules.items()
        }

        def build_case(
            condition: Column, verdict: str, explanation: str, statistics: Sequence[str]
        ) -> Column:
            reason = _format_reason(f"{metric} {explanation}", statistics, thresholds)
            return when(condition, struct(lit(verdict).alias("verdict"), reason))

        cases = [
            build_case(
                selected_rule_no == rule_no,
                "recommended",
                f"wins: {rule.because}",
                rule.statistics,
            )
            for rule_no, rule in rules.items()
        ]
        if metric == "euclidean":
            for rule_no, rule in enumerate(METRIC_RULES[:-1], start=1):
                explanation = f"is misled: {rule.because}"
                cases.append(
                    build_case(
                        selected_rule_no == rule_no,
                        "misled",
                        explanation,
                        rule.statistics,
                    )
                )
        if metric == "manhattan":
            explanation = "loses: on sparse data it counts non-zero values rather than their overlap"
            is_sparse = _meets_thresholds(["sparsity"], thresholds)
            cases.append(
                build_case(is_sparse, "zero_sensitive", explanation, ["sparsity"])
            )
        for rule_no, rule in rules.items():
            explanation = f"would suit, but an earlier rule wins: {rule.because}"
            cases.append(
                build_case(
                    conditions[rule_no], "suitable", explanation, rule.statistics
                )
            )
        required_stats = sorted(
            {name for rule in rules.values() for name in rule.statistics}
        )
        cases.append(
            build_case(
                lit(True),
                "not_indicated",
                "loses: no rule for it holds",
                required_stats,
            )
        )
        first_match = coalesce(
            *(when(condition, rule_no) for rule_no, condition in conditions.items())
        )
        return {"metric": metric, "rule_no": first_match, "judged": coalesce(*cases)}

    assessments = advise(fingerprints, thresholds).select(
        key, explode_rows(map(assess_metric, METRICS))
    )
    return assessments.select(key, "metric", "rule_no", "judged.*")


def _thresholds_by_statistic(thresholds: Thresholds) -> dict[str, float]:
    return {
        "sparsity": thresholds.sparsity,
        "scale_variance": thresholds.scale_variance,
        "binary_ratio": thresholds.binary_ratio,
        "max_correlation": thresholds.correlation,
    }


def _meets_thresholds(statistics: Sequence[str], thresholds: Thresholds) -> Column:
    limits = _thresholds_by_statistic(thresholds)
    return reduce(
        and_,
        (round_for_comparison(name) >= limits[name] for name in statistics),
        lit(True),
    )


def _format_reason(
    message: str, statistics: Sequence[str], thresholds: Thresholds
) -> Column:
    """Format ``message`` with the values and thresholds of ``statistics`` (all, if empty)."""
    limits = _thresholds_by_statistic(thresholds)
    names = statistics or limits
    stats_template = ", ".join(
        f"{name} %.4f (threshold {limits[name]:g})" for name in names
    )
    return format_string(f"{message}. Measured: {stats_template}", *names).alias(
        "reason"
    )
