"""Iterative refinement of per-group estimates.

A rule is defined once as column expressions and executed in one of two ways. Small groups are
collected into one array each, and every pass runs over that array. Large groups are never
collected into a single array: each pass runs as a distributed aggregation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.binding import bind
from wattline.functions.samples import array_mean, array_std_dev
from wattline.plans.lookups import Lookup
from wattline.session import checkpoint

MAX_COLLECTED_VALUES = 100_000


@dataclass(frozen=True)
class SplitStats:
    """Statistics for the selected and unselected values in one pass."""

    count: Column
    mean: Column
    std_dev: Column
    other_count: Column
    other_mean: Column


@dataclass(frozen=True)
class RefinementRule:
    """Initial value and per-pass update for a group's state, a struct with a boolean ``done``."""

    start: Column
    selects: Callable[[Column, Column], Column]
    step: Callable[[Column, SplitStats], Column]
    max_passes: int


def refine(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    chunk_key: Column,
    rule: RefinementRule,
    max_gathered: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return each group's final ``state``. ``chunk_key`` must split groups into bounded chunks."""
    chunks = checkpoint(
        df.groupBy(*by, chunk_key.alias("piece")).agg(
            F.collect_list(F.col(value_col).cast("double")).alias("values")
        )
    )
    group_sizes = chunks.groupBy(*by).agg(F.sum(F.size("values")).alias("large_size"))
    large_groups = Lookup(group_sizes.filter(F.col("large_size") > max_gathered), by)
    small_group_states = (
        large_groups.attach(chunks, F.col("piece"), "left")
        .filter(F.col("large_size").isNull())
        .groupBy(*by)
        .agg(F.flatten(F.collect_list("values")).alias("values"))
        .select(*by, _refine_array(F.col("values"), rule).alias("state"))
    )
    if large_groups.table.isEmpty():
        return small_group_states
    large_group_chunks = checkpoint(large_groups.attach(chunks, F.col("piece")))
    return small_group_states.unionByName(
        _refine_distributed(large_group_chunks, by, rule)
    )


def _refine_array(values: Column, rule: RefinementRule) -> Column:
    def run_pass(state: Column, _: Column) -> Column:
        def update_state(selected_values: Column, mean: Column) -> Column:
            other_values = F.filter(values, lambda value: ~rule.selects(state, value))
            stats = SplitStats(
                count=F.size(selected_values).cast("bigint"),
                mean=mean,
                std_dev=array_std_dev(selected_values, mean),
                other_count=(F.size(values) - F.size(selected_values)).cast("bigint"),
                other_mean=bind(other_values, array_mean),
            )
            return rule.step(state, stats)

        selected = F.filter(values, lambda value: rule.selects(state, value))
        next_state = bind(
            selected,
            lambda xs: bind(array_mean(xs), lambda mean: update_state(xs, mean)),
        )
        return F.when(state["done"], state).otherwise(next_state)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(rule.max_passes)), rule.start, run_pass
    )


def _refine_distributed(
    chunks: DataFrame, by: Sequence[str], rule: RefinementRule
) -> DataFrame:
    state, value = F.col("state"), F.col("value")
    selected = F.when(F.col("selected"), value)
    other = F.when(~F.col("selected"), value)
    stats = SplitStats(
        F.count(selected),
        F.avg(selected),
        F.stddev_pop(selected),
        F.count(other),
        F.avg(other),
    )
    active = chunks.withColumn("state", rule.start)
    finished = []
    for _ in range(rule.max_passes):
        next_states = (
            active.select(*by, "state", F.explode("values").alias("value"))
            .withColumn("selected", rule.selects(state, value))
            .groupBy(*by, "state")
            .agg(rule.step(state, stats).alias("next_state"))
        )
        states = Lookup(next_states.select(*by, F.col("next_state").alias("state")), by)
        finished.append(states.table.filter(state["done"]))
        unfinished = states.table.filter(~state["done"])
        if unfinished.isEmpty():
            break
        active = states.attach(chunks, F.col("piece")).filter(~state["done"])
    return reduce(DataFrame.unionByName, [*finished, unfinished])
