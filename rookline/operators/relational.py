"""Per-key flags, unions and the keyed upsert."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_extremes(df: DataFrame, by: list[str], value: str, first_name: str, last_name: str,
                  stats_from: DataFrame | None = None) -> DataFrame:
    """Flags for ``value`` equal to its per-key minimum and maximum (ties all true,
    a NULL key or value gives NULL).

    The extremes are a grouped aggregate, so partial aggregation absorbs a hot
    key.  They are joined back on key and value together: the wide rows of a
    key with most of the table are dealt by value, over all tasks.
    ``stats_from`` may supply the same keys and values from a narrower source
    (for instance the raw table before an expensive projection)."""
    ext = (stats_from if stats_from is not None else df).groupBy(*by).agg(
        F.min(value).alias("__min"), F.max(value).alias("__max"))
    ends = ext.select(*by, "__min", "__max", F.explode(F.array_distinct(F.array("__min", "__max"))).alias(value))
    ends = ends.select(*by, value, (F.col(value) == F.col("__min")).alias(first_name),
                       (F.col(value) == F.col("__max")).alias(last_name))
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*by, value]])
    return df.join(ends, on=[*by, value], how="left").withColumns(
        {name: F.when(known, F.coalesce(name, F.lit(False))) for name in (first_name, last_name)})


def union_relations(relations: list[DataFrame], include: list[str] | None = None,
                    source_column_name: str | None = None, source_names: list[str] | None = None) -> DataFrame:
    """UNION ALL by column name; columns missing from a relation become NULL.

    With ``include`` only those columns are kept; with ``source_column_name``
    each row carries the name of the relation it came from."""
    parts = []
    for i, rel in enumerate(relations):
        r = rel.select(*include) if include else rel
        if source_column_name:
            tag = source_names[i] if source_names else f"relation_{i}"
            r = r.withColumn(source_column_name, F.lit(tag))
        parts.append(r)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def union_distinct(*relations: DataFrame) -> DataFrame:
    """Multi-way UNION (duplicates removed)."""
    return reduce(lambda a, b: a.unionByName(b), relations).distinct()


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keyed upsert: each batch key keeps its last row by ``order`` and replaces
    every other column of the target row with that key (NULLs included).

    The last write per key is a grouped max over a struct, so a key repeated
    many times in one batch stays a partial aggregate; the replacement is an
    anti-join plus a union by name."""
    value_cols = [c for c in target.columns if c not in keys]
    last = batch.groupBy(*keys).agg(F.max(F.struct(F.struct(*order).alias("__o"), *value_cols)).alias("__b"))
    latest = last.select(*keys, *[F.col(f"__b.{c}").alias(c) for c in value_cols])
    kept = target.join(latest.select(*keys), on=keys, how="left_anti")
    return kept.select(*target.columns).unionByName(latest.select(*target.columns))
