"""A short-circuiting cascade of quality filter rules, ordered by profiling a sample.

Rules are predicates on text *metrics*, and computing the metrics dominates the cost. A single job over a sample
times each metric and counts which rules reject the same documents. The rules are then ordered greedily: the next
rule is the one that rejects the most remaining documents per nanosecond of metrics not yet computed. Metrics are
evaluated lazily, when a rule first needs them, so a rejected document skips all later metrics.

Rule order affects performance and which rule is reported for a document, but never whether the document is kept.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    inline,
    java_method,
    lit,
    struct,
    when,
)

from shelfmark.llm.expressions import let_bind

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Metric:
    """A value computed from the metrics in ``inputs``, or from the text if ``inputs`` is empty."""

    name: str
    compute: Callable[..., Column]
    inputs: tuple[Metric, ...] = ()


@dataclass(frozen=True)
class Rule:
    """Rejects a document when the ``rejects`` predicate is true for the values of ``inputs``. Null does not reject."""

    name: str
    rejects: Callable[..., Column]
    inputs: tuple[Metric, ...]


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: mean nanoseconds per metric, and the document count for each set of failed rules."""

    nanos: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def filter_documents(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule, with all their columns.

    Null text is treated as empty, long text is not truncated, and duplicate rows are evaluated independently.
    Rule order, including ties, never affects the result. No columns are added, so there are no name collisions
    with ``docs``. Empty input produces empty output.
    """
    ordered_rules = order_rules(
        rules, profile_rules(docs, rules, text=text, sample_rows=sample_rows)
    )
    return docs.where(_first_failed_rule(ordered_rules, _MetricScope(text)).isNull())


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[Metric] = (),
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``rejected_by`` (the first failed rule, or null) and one column per metric in ``report``.

    Reported metrics are computed for every document, so rules reuse them at no extra cost. The new columns replace
    existing columns with the same names. Edge cases are handled as in ``filter_documents``.
    """
    ordered_rules = order_rules(
        rules,
        profile_rules(docs, rules, text=text, sample_rows=sample_rows),
        free=report,
    )

    def build_result(scope: _MetricScope) -> Column:
        metric_cols = [scope.values[metric].alias(metric.name) for metric in report]
        return struct(
            *metric_cols, _first_failed_rule(ordered_rules, scope).alias("rejected_by")
        )

    other_cols = docs.drop("rejected_by", *(metric.name for metric in report)).columns
    return docs.select(
        *(f"`{name}`" for name in other_cols),
        inline(array(_MetricScope(text).having(report, build_result))),
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Run all rules on about ``sample_rows`` documents, timing each metric on the executors."""
    metrics = _resolve_dependencies(metric for rule in rules for metric in rule.inputs)
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_metric(metric: Metric) -> Column:
        def build_timing(scope: _MetricScope) -> Column:
            return struct(
                nano_time.alias("start"),
                scope.compute(metric).alias("value"),
                nano_time.alias("end"),
            )

        return _MetricScope(text).having(metric.inputs, build_timing).alias(metric.name)

    sample = docs.sample(fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    timings = sample.select(*map(time_metric, metrics))
    failed_rules = (
        when(rule.rejects(*(timings[m.name].value for m in rule.inputs)), rule.name)
        for rule in rules
    )
    total_nanos = (F.sum(timings[m.name].end - timings[m.name].start) for m in metrics)
    stats = timings.groupBy(
        array_compact(array(*failed_rules)).alias("rejections")
    ).agg(F.count("*").alias("docs"), array(*total_nanos).alias("nanos"))
    rows = stats.collect()
    sample_size = max(sum(row.docs for row in rows), 1)
    return RuleProfile(
        {
            m.name: sum(row.nanos[i] for row in rows) / sample_size
            for i, m in enumerate(metrics)
        },
        {frozenset(row.rejections): row.docs for row in rows},
    )


def order_rules(
    rules: Sequence[Rule], profile: RuleProfile, free: Sequence[Metric] = ()
) -> list[Rule]:
    """Order rules greedily by rejections per unit cost, counting only documents that pass the earlier rules."""
    ordered_rules, computed, passing_counts = (
        [],
        set(_resolve_dependencies(free)),
        dict(profile.outcomes),
    )

    def rejections_per_cost(rule: Rule) -> float:
        # Smooth by 0.5 so that rules with no rejections in the sample are still ordered by cost.
        rejected = 0.5 + sum(
            count
            for rejections, count in passing_counts.items()
            if rule.name in rejections
        )
        return rejected / (
            1
            + sum(
                profile.nanos[m.name]
                for m in _resolve_dependencies(rule.inputs)
                if m not in computed
            )
        )

    while remaining_rules := [rule for rule in rules if rule not in ordered_rules]:
        best = max(remaining_rules, key=rejections_per_cost)
        ordered_rules.append(best)
        computed.update(_resolve_dependencies(best.inputs))
        passing_counts = {
            rejections: count
            for rejections, count in passing_counts.items()
            if best.name not in rejections
        }
    return ordered_rules


class _MetricScope:
    """Tracks the metrics already computed at a given point in an expression."""

    def __init__(self, text: str, values: Mapping[Metric, Column] | None = None):
        self.text = text
        self.values = values or {}

    def having(
        self, metrics: Sequence[Metric], body: Callable[[_MetricScope], Column]
    ) -> Column:
        """Evaluate ``body`` in a scope extended with ``metrics`` and their dependencies."""
        missing = next(
            (
                metric
                for metric in _resolve_dependencies(metrics)
                if metric not in self.values
            ),
            None,
        )
        if missing is None:
            return body(self)
        return let_bind(
            self.compute(missing),
            lambda value: _MetricScope(
                self.text, {**self.values, missing: value}
            ).having(metrics, body),
        )

    def compute(self, metric: Metric) -> Column:
        return metric.compute(
            *[self.values[dep] for dep in metric.inputs]
            or [coalesce(self.text, lit(""))]
        )

    def rejects(self, rule: Rule) -> Column:
        return rule.rejects(*(self.values[metric] for metric in rule.inputs))


def _first_failed_rule(rules: Sequence[Rule], scope: _MetricScope) -> Column:
    if not rules:
        return lit(None).cast("string")
    rule, *rest = rules
    return scope.having(
        rule.inputs,
        lambda inner: when(inner.rejects(rule), rule.name).otherwise(
            _first_failed_rule(rest, inner)
        ),
    )


def _resolve_dependencies(metrics: Iterable[Metric]) -> list[Metric]:
    """Return the metrics and their transitive dependencies, deduplicated and in topological order."""
    return list(
        dict.fromkeys(
            dep
            for metric in metrics
            for dep in (*_resolve_dependencies(metric.inputs), metric)
        )
    )
