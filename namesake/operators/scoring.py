"""Score and filter row pairs using the Dice coefficients of their fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, and_, ge, gt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from namesake.operators.joins import with_columns_no_pushdown


@dataclass(frozen=True)
class Field:
    """A token column, with the score weight and lower bound (``floor``) of its Dice coefficient."""

    name: str
    weight: float = 1.0
    floor: float = 0.0


@dataclass(frozen=True)
class Scoring:
    """A weighted sum of Dice coefficients, with an overall threshold and per-field floors.

    Inclusive bounds compare with ``>=``, exclusive bounds with ``>``. Methods that take ``coefficients``, one per
    field, read the ``<field>_dice`` columns by default.
    """

    fields: tuple[Field, ...]
    threshold: float = 0.0
    threshold_inclusive: bool = True
    floors_inclusive: bool = False

    def __post_init__(self) -> None:
        for field in self.fields:
            if (
                field.weight < 0
                or field.floor < 0
                or (field.floor == 0 and self.floors_inclusive)
            ):
                raise ValueError(
                    f"{field} needs a weight of 0 or more and a floor that rejects a coefficient of 0."
                )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def dice_columns(self) -> list[str]:
        return [f"{field.name}_dice" for field in self.fields]

    @property
    def top_score(self) -> float:
        """The maximum score, reached by two identical rows."""
        return self.score([1.0] * len(self.fields))

    @property
    def accepts_equal_rows(self) -> bool:
        return self.accepts([1.0] * len(self.fields))

    def at(self, threshold: float) -> Scoring:
        return replace(self, threshold=threshold)

    def score(self, coefficients: Sequence[Column] | None = None) -> Column:
        return reduce(
            add,
            (field.weight * value for field, value in self._with_fields(coefficients)),
        )

    def passes_floors(self, coefficients: Sequence[Column] | None = None) -> Column:
        compare = ge if self.floors_inclusive else gt
        return reduce(
            and_,
            (
                compare(value, field.floor)
                for field, value in self._with_fields(coefficients)
            ),
        )

    def passes_threshold(
        self, score: Column, threshold: Column | None = None
    ) -> Column:
        compare = ge if self.threshold_inclusive else gt
        return compare(score, self.threshold if threshold is None else threshold)

    def accepts(self, coefficients: Sequence[Column] | None = None) -> Column:
        meets_floors = self.passes_floors(coefficients)
        return (
            meets_floors & self.passes_threshold(self.score(coefficients))
            if self.threshold > 0
            else meets_floors
        )

    def keep_accepted(
        self, candidates: DataFrame, coefficients: Sequence[Column]
    ) -> DataFrame:
        """Return the accepted ``candidates``, adding ``coefficients`` as ``<field>_dice`` columns and a ``score``."""
        with_dice = with_columns_no_pushdown(
            candidates, **dict(zip(self.dice_columns, coefficients, strict=True))
        )
        return with_dice.filter(self.accepts()).withColumn("score", self.score())

    def _with_fields(
        self, coefficients: Sequence[Column] | None
    ) -> zip[tuple[Field, Column]]:
        return zip(
            self.fields, coefficients or map(col, self.dice_columns), strict=True
        )
