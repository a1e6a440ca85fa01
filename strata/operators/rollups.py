"""Tables of groups and measures, computed from events at once or from states that add up.

A table's state has one row per group with its counters, and one row for each
different value whose number matters: users, addresses, pages, latencies.  Such
a row notes which conditions the value ever met.  So distinct counts, conditional
ones too, are plain sums over the state, percentiles are weighted, and states of
several batches or days merge by key without their events.

Every aggregation combines rows before it shuffles, so a group that holds most
events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import measures as m

#: Number of first values kept per group (user agents, navigation pages).
SAMPLE_SIZE = 5

_MEASURE, _VALUE, _TIMES, _FLAGS, _FIRST = "_measure", "_value", "_times", "_flags", "_first"
_LATENCY = "response_time_ms"


@dataclass(frozen=True)
class Rollup:
    """A table's groups, what is measured of each, and the columns made from that."""

    keys: dict[str, Column]
    #: Result columns, over the names of keys and measures.
    columns: list[str | Column]
    #: Aggregates that add up.
    counters: dict[str, Column]
    #: Smallest or largest value of a column: the aggregate function and the column.
    extremes: dict[str, tuple[Callable, str]] = field(default_factory=dict)
    #: Distinct values of a column, among events that meet a condition if there is one.
    distinct: dict[str, tuple[str, Column | None]] = field(default_factory=dict)
    #: Percentiles of the latency.
    quantiles: dict[str, float] = field(default_factory=dict)
    #: Name and column of the values of the group's first events, duplicates kept.
    first: tuple[str, str] | None = None
    #: The events that count, and the groups that remain.
    events: Column | None = None
    having: Column | None = None
    #: Groups are many and small: their percentiles are cheapest inside the main aggregation.
    small_groups: bool = False


def _keyed(table: Rollup, silver: DataFrame) -> DataFrame:
    return (silver if table.events is None else silver.where(table.events)).withColumns(table.keys)


def _result(table: Rollup, measured: DataFrame) -> DataFrame:
    if table.first:
        name, column = table.first
        measured = measured.withColumn(name, F.transform(name, lambda event: event[column]))
    result = measured.select(*table.columns)
    return result if table.having is None else result.where(table.having)


def _first(table: Rollup, events: DataFrame, alias: str) -> DataFrame:
    return m.first_n(events, list(table.keys), ["event_ts", "event_id", table.first[1]], SAMPLE_SIZE, alias)


def from_events(table: Rollup, silver: DataFrame, approx: bool = False) -> DataFrame:
    """The table from all events, in one aggregation; `approx` bounds the memory of distinct counts and percentiles."""
    events, keys = _keyed(table, silver), list(table.keys)
    measures = [count.alias(name) for name, count in table.counters.items()]
    measures += [pick(column).alias(name) for name, (pick, column) in table.extremes.items()]
    measures += [m.distinct(F.col(column) if condition is None else F.when(condition, F.col(column)), approx).alias(name)
                 for name, (column, condition) in table.distinct.items()]
    inline = bool(table.quantiles) and (approx or table.small_groups)
    if inline:
        measures.append(m.latency_percentiles(*table.quantiles.values(), approx=approx).alias(_LATENCY))
    measured = events.groupBy(*keys).agg(*measures)
    if inline:
        measured = measured.withColumns({name: F.col(_LATENCY)[i] for i, name in enumerate(table.quantiles)})
    elif table.quantiles:
        measured = measured.join(m.latency_percentiles_by(events, keys, table.quantiles), keys)
    if table.first:
        measured = measured.join(_first(table, events, table.first[0]), keys)
    return _result(table, measured)


def _conditions(table: Rollup) -> dict[str, list[tuple[str, Column | None]]]:
    """For each column whose distinct values are counted: the measures, in the order of their flag bits."""
    out = {}
    for name, (column, condition) in table.distinct.items():
        out.setdefault(column, []).append((name, condition))
    return out


def states(table: Rollup, silver: DataFrame) -> DataFrame:
    """What `table` needs to know of these events: groups with counters, and their different values."""
    events, keys = _keyed(table, silver), list(table.keys)
    measured = lambda name: F.lit(name).alias(_MEASURE)
    parts = [events.groupBy(*keys).agg(
        measured(""), *(count.alias(name) for name, count in table.counters.items()),
        *(pick(column).alias(name) for name, (pick, column) in table.extremes.items()))]
    for column, conditions in _conditions(table).items():
        bits = [F.lit(1 << i) if condition is None else F.when(condition, 1 << i).otherwise(0) for i, (_, condition) in enumerate(conditions)]
        parts.append(events.groupBy(*keys, F.col(column).alias(_VALUE)).agg(measured(column), F.bit_or(reduce(Column.bitwiseOR, bits)).alias(_FLAGS)))
    if table.quantiles:
        parts.append(events.groupBy(*keys, F.col(_LATENCY).cast("string").alias(_VALUE)).agg(measured(_LATENCY), m.rows().alias(_TIMES)))
    if table.first:
        parts.append(_first(table, events, _FIRST).withColumn(_MEASURE, F.lit("")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _totals(table: Rollup) -> list[Column]:
    """Counters, extremes and first values over several rows of a state."""
    out = [F.sum(name).alias(name) for name in table.counters]
    out += [pick(name).alias(name) for name, (pick, _) in table.extremes.items()]
    if table.first:
        out.append(F.slice(F.sort_array(F.flatten(F.collect_list(_FIRST))), 1, SAMPLE_SIZE).alias(_FIRST))
    return out


def merged(table: Rollup, several: DataFrame) -> DataFrame:
    """One state from the states of several batches or shorter periods."""
    keys = {name: F.col(name) if name in several.columns else key for name, key in table.keys.items()}
    if not table.quantiles and _TIMES in several.columns:
        several = several.where(F.col(_MEASURE) != _LATENCY).drop(_TIMES)
    seen = [f(name).alias(name) for name, f in ((_FLAGS, F.bit_or), (_TIMES, F.sum)) if name in several.columns]
    return several.withColumns(keys).groupBy(*keys, _MEASURE, _VALUE).agg(*_totals(table), *seen) if seen else \
        several.withColumns(keys).groupBy(*keys, _MEASURE).agg(*_totals(table))


def from_states(table: Rollup, state: DataFrame) -> DataFrame:
    """The table from a state that lists each group's values once."""
    measures = _totals(table)
    for column, conditions in _conditions(table).items():
        measures += [F.count_if((F.col(_MEASURE) == column) & (F.col(_FLAGS).bitwiseAND(1 << i) != 0)).alias(name)
                     for i, (name, _) in enumerate(conditions)]
    if table.quantiles:
        latency = F.when(F.col(_MEASURE) == _LATENCY, F.col(_VALUE).cast("int"))
        measures.append(F.percentile(latency, list(table.quantiles.values()), F.coalesce(_TIMES, F.lit(0))).alias(_LATENCY))
    measured = state.groupBy(*table.keys).agg(*measures)
    measured = measured.withColumns({name: F.col(_LATENCY)[i] for i, name in enumerate(table.quantiles)}) if table.quantiles else measured
    return _result(table, measured.withColumnRenamed(_FIRST, table.first[0]) if table.first else measured)
