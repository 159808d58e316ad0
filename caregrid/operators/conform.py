"""Conforming differently headed sources to one set of target columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Resolution:
    """Which source column feeds each target, and what is missing."""

    mapping: dict[str, str | None]
    missing_required: tuple[str, ...]

    @property
    def usable(self) -> bool:
        return not self.missing_required


def resolve_columns(columns: Sequence[str], targets) -> Resolution:
    """Pick, per target, the first alias present among ``columns``.

    The choice is made once per source from its header, never per row: a
    survey file holding both an answer percentage and a star rating always
    reads the percentage.
    """
    present = set(columns)
    mapping = {t.name: next((a for a in t.aliases if a in present), None) for t in targets}
    missing = tuple(t.name for t in targets if t.required and mapping[t.name] is None)
    return Resolution(mapping, missing)


def conformed(resolution: Resolution, target: str) -> Column:
    """The source column for ``target``, or a typed NULL when it is absent."""
    source = resolution.mapping[target]
    if source is None:
        return F.lit(None).cast("string").alias(target)
    return F.col(f"`{source}`").alias(target)
