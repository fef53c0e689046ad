"""Running SQL aggregates, evaluated before and after every row of an ordered stream."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, try_divide
from pyspark.sql.types import StructType

from clicktide.operators import changelog
from clicktide.operators.timeline import Fold, Timeline, highest, lowest, total
from clicktide.sinks.tables import MergeTable
from clicktide.streaming.dedupe import deduplicate_across_batches
from clicktide.streaming.ordered import OrderedBatch

_AGGREGATE_PATTERN = re.compile(
    r"(?is)\s*(count|sum|avg|min|max)\s*\(\s*(distinct\b)?(.+)\)\s+as\s+(\w+)\s*"
)
_FOLDS = {"count": total, "sum": total, "min": lowest, "max": highest}
_ROW_COUNT_COL = "_rows"


class Aggregate(NamedTuple):
    function: str
    is_distinct: bool
    argument: str
    name: str

    @property
    def parts(self) -> dict[str, str]:
        """Mapping from each partial aggregate column kept in state to its aggregate function."""
        functions = ("sum", "count") if self.function == "avg" else (self.function,)
        return {f"_{function}_{self.name}": function for function in functions}

    def amounts(self) -> list[Column]:
        """Return a single row's contribution to each partial aggregate."""
        non_null_count = isnotnull(self.name).cast("bigint")
        return [
            (non_null_count if function == "count" else col(self.name)).alias(
                partial_name
            )
            for partial_name, function in self.parts.items()
        ]

    def value(self, partials: dict[str, Column]) -> Column:
        operands = [partials[name] for name in self.parts]
        return try_divide(*operands) if self.function == "avg" else operands[0]


@dataclass(frozen=True)
class RunningQuery:
    """A query run as timeline folds, with grouping expressions and arguments left to Spark SQL."""

    group_by: tuple[str, ...]
    aggregates: tuple[Aggregate, ...]

    @classmethod
    def of(cls, group_by: Sequence[str], agg_exprs: Sequence[str]) -> "RunningQuery":
        aggregates = []
        for expr in agg_exprs:
            if not (match := _AGGREGATE_PATTERN.fullmatch(expr)):
                raise ValueError(
                    f"expected an aggregate like 'SUM(x) AS name', not {expr!r}"
                )
            function, distinct, argument, name = match.groups()
            argument = "1" if argument.strip() == "*" else argument
            aggregates.append(
                Aggregate(function.lower(), bool(distinct), argument, name)
            )
        return cls(tuple(group_by), tuple(aggregates))

    def inputs_sql(self, view: str, where: str) -> str:
        """Build SQL selecting ``seq``, the grouping keys and each argument aliased as its aggregate."""
        arguments = (f"{agg.argument} AS {agg.name}" for agg in self.aggregates)
        return f"SELECT {', '.join(['seq', *self.group_by, *arguments])} FROM {view} WHERE {where}"

    def change_schema(self, inputs: DataFrame) -> StructType:
        keys = self._keys(inputs)
        partials = {name: col(name) for name in self._folds()}
        totals = self._totals(self._amounts(inputs), keys)
        df = totals.withColumns(
            {"seq": lit(0).cast("bigint"), "_values": self._values(partials)}
        )
        return df.select("seq", lit("").alias("op"), *keys, "_values.*").schema

    def changes(self, batch: OrderedBatch) -> DataFrame:
        keys = self._keys(batch.rows)
        folds = self._folds()
        df = batch.rows
        for agg in self.aggregates:
            if agg.is_distinct:
                df = _nullify_duplicates(batch, df, keys, agg.name)
        contributions = batch.cache(self._amounts(df))

        batch_totals = self._totals(contributions, keys)
        path = batch.run.state_path("aggregates")
        state_table = MergeTable(
            batch.spark,
            path,
            batch_totals.schema,
            lambda partials: self._totals(partials, keys),
        )
        previous_totals = batch.narrow(state_table.unmerged(before=batch.id), keys)
        batch.meanwhile(state_table.apply, batch_totals)

        # Totals from previous batches are unioned in as rows with a null seq, which sort first.
        combined = contributions.unionByName(previous_totals, allowMissingColumns=True)
        timeline = Timeline.of(combined, keys, ["seq"], batch.cuts(keys))
        scanned = timeline.scan(
            **{f"{name}_old": fold.before() for name, fold in folds.items()}
        )
        old_partials = {name: col(f"{name}_old") for name in folds}
        new_partials = {
            name: fold.combine(old_partials[name], col(name))
            for name, fold in folds.items()
        }
        batch_df = scanned.rows.filter(isnotnull("seq"))
        changelog_df = changelog.changes(
            batch_df,
            old_partials[_ROW_COUNT_COL].isNull(),
            self._values(old_partials),
            self._values(new_partials),
            "_values",
        )
        return changelog_df.select("seq", "op", *keys, "_values.*")

    def _keys(self, inputs: DataFrame) -> list[str]:
        return inputs.columns[1 : 1 + len(self.group_by)]

    def _folds(self) -> dict[str, Fold]:
        partials = (partial for agg in self.aggregates for partial in agg.parts.items())
        return {_ROW_COUNT_COL: total(_ROW_COUNT_COL)} | {
            name: _FOLDS[function](name) for name, function in partials
        }

    def _amounts(self, inputs: DataFrame) -> DataFrame:
        contributions = (expr for agg in self.aggregates for expr in agg.amounts())
        return inputs.select(
            "seq", *self._keys(inputs), lit(1).alias(_ROW_COUNT_COL), *contributions
        )

    def _totals(self, contributions: DataFrame, keys: Sequence[str]) -> DataFrame:
        agg_exprs = (fold.running.alias(name) for name, fold in self._folds().items())
        return contributions.groupBy(*keys).agg(*agg_exprs)

    def _values(self, partials: dict[str, Column]) -> Column:
        return struct(*(agg.value(partials).alias(agg.name) for agg in self.aggregates))


def _nullify_duplicates(
    batch: OrderedBatch, df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Set ``column`` to null where its value has already occurred in the group, in any batch."""
    grouped = batch.rows.filter(isnotnull(column)).groupBy(*keys, column)
    first_occurrences = grouped.agg(F.min("seq").alias("seq"))
    new_values = deduplicate_across_batches(
        batch, first_occurrences, [*keys, column], name=f"distinct-{column}"
    )
    return df.drop(column).join(new_values.select("seq", column), "seq", "left")
