"""Event-time windows over transaction lines, computed at once or from parts that can be merged.

A ``WindowTable`` names its measures.  ``of`` computes the table from lines.
``parts`` reduces lines to one row per pane (the step between window starts) and
group; parts of several batches merge into the parts of all their lines, and
``total`` gives the table from them.  Distinct counts stay exact, because parts keep the
counted values apart; approximate ones keep a sketch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import safe_ratio
from tillwise.operators.cleaning import flatten_window

SKETCH_BITS = 12  # 4096 registers: about 1.6% deviation
SPAN_WINDOWS = 12  # so many windows' lengths make a span of time that is shuffled as one
SECONDS = {"minute": 60, "hour": 3600}


def seconds(length: str) -> int:
    """Length of a window such as ``5 minutes`` or ``1 hour``."""
    number, unit = length.split()
    return int(number) * SECONDS[unit.rstrip("s")]


@dataclass(frozen=True)
class Measure:
    """How a column of a window table comes from lines, what parts it needs, and how those add up."""

    direct: Column
    parts: Mapping[str, tuple[Column, Callable[[str], Column]]]
    total: Column
    value: str | None = None  # a column whose distinct values must stay apart


def lines() -> Measure:
    """Number of lines."""
    return Measure(F.count(F.lit(1)), {"lines": (F.count(F.lit(1)), F.sum)}, F.sum("lines"))


def total(c: str) -> Measure:
    return Measure(F.sum(c), {f"sum_{c}": (F.sum(c), F.sum)}, F.sum(f"sum_{c}"))


def mean(c: str) -> Measure:
    parts = {f"sum_{c}": (F.sum(c), F.sum), f"n_{c}": (F.count(c), F.sum)}
    return Measure(F.avg(c), parts, safe_ratio(F.sum(f"sum_{c}"), F.sum(f"n_{c}")))


def least(c: str) -> Measure:
    return Measure(F.min(c), {f"min_{c}": (F.min(c), F.min)}, F.min(f"min_{c}"))


def most(c: str) -> Measure:
    return Measure(F.max(c), {f"max_{c}": (F.max(c), F.max)}, F.max(f"max_{c}"))


def distinct(c: str) -> Measure:
    """Exact number of distinct values."""
    return Measure(F.count_distinct(c), {}, F.count_distinct(c), value=c)


def about_distinct(c: str) -> Measure:
    """Number of distinct values by a sketch."""
    sketch = F.hll_sketch_agg(c, SKETCH_BITS)
    return Measure(F.hll_sketch_estimate(sketch), {f"sketch_{c}": (sketch, F.hll_union_agg)},
                   F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{c}")))


@dataclass(frozen=True)
class WindowTable:
    """Measures per window and group.

    Windows are half-open and start at multiples of ``slide`` (of ``length`` if
    they do not overlap) from the epoch; a line lands in every window that
    contains it.  ``finish`` adds derived columns or filters rows.  With ``once``,
    lines that share that column's value count as one.
    """

    keys: tuple[str, ...]
    length: str
    measures: Callable[[], Mapping[str, Measure]]
    slide: str | None = None
    watermark: str | None = None
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows
    once: str | None = None

    def _windows(self, rows: DataFrame, time: str, columns: list[Column]) -> DataFrame:
        if not self.slide:
            return self.finish(flatten_window(rows.groupBy(F.window(time, self.length).alias("window"), *self.keys).agg(*columns)))
        return self.finish(flatten_window(self._sliding(rows, time).groupBy("_span", "window", *self.keys).agg(*columns).drop("_span")))

    def _sliding(self, rows: DataFrame, time: str) -> DataFrame:
        """Each row once for every window that contains it.

        Rows are shuffled by group and span of time before they are repeated, not
        after.  A window belongs to the span it starts in, so only rows near the
        start of a span go to two.
        """
        length, slide = seconds(self.length), seconds(self.slide)
        size = SPAN_WINDOWS * length
        at = F.unix_seconds(time)
        last = F.floor(at / slide) * slide
        first = F.floor((at - length) / slide) * slide + slide
        spans = F.sequence(F.floor(first / size), F.floor(last / size))
        dealt = (rows.where(F.col(time).isNotNull()).withColumns({"_first": first, "_last": last})
                 .withColumn("_span", F.explode(spans)).repartition("_span", *self.keys))
        starts = F.sequence(F.greatest("_first", F.ceil(F.col("_span") * size / slide) * slide),
                            F.least("_last", F.ceil((F.col("_span") + 1) * size / slide) * slide - slide), F.lit(slide))
        return dealt.withColumn("_start", F.explode(starts)).withColumn("window", F.struct(
            F.timestamp_seconds("_start").alias("start"), F.timestamp_seconds(F.col("_start") + length).alias("end")))

    def of(self, lines: DataFrame) -> DataFrame:
        """The table of these lines."""
        if self.once:
            lines = lines.dropDuplicates([self.once])
        elif self.watermark:
            lines = lines.withWatermark("EventTime", self.watermark)
        return self._windows(lines, "EventTime", [m.direct.alias(name) for name, m in self.measures().items()])

    def _grain(self) -> list[str]:
        values = [m.value for m in self.measures().values() if m.value]
        return list(dict.fromkeys(["pane", *self.keys, *values]))

    def _parts(self) -> dict[str, tuple[Column, Callable[[str], Column]]]:
        return {name: part for m in self.measures().values() for name, part in m.parts.items()}

    def parts(self, lines: DataFrame) -> DataFrame:
        """What the table keeps of these lines: one row per ``pane`` and group."""
        lines = lines.withColumn("pane", F.window("EventTime", self.slide or self.length)["start"])
        if self.once:
            return lines.dropDuplicates([self.once])
        return lines.groupBy(*self._grain()).agg(*[first.alias(name) for name, (first, _) in self._parts().items()])

    def merge(self, parts: DataFrame) -> DataFrame:
        """Parts of several batches as those of all their lines."""
        if self.once:
            return parts.dropDuplicates([self.once])
        return parts.groupBy(*self._grain()).agg(*[merge(name).alias(name) for name, (_, merge) in self._parts().items()])

    def total(self, parts: DataFrame) -> DataFrame:
        """The table of the lines that merged ``parts`` stand for."""
        name = "direct" if self.once else "total"
        return self._windows(parts, "pane", [getattr(m, name).alias(c) for c, m in self.measures().items()])
