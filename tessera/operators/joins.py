"""Join patterns beyond a plain equi-join.

None of them forces a broadcast: the optimizer broadcasts a side when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution can switch to a broadcast at run time once a side is measured, so
every join keeps a sort-merge fallback when its small side turns out large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def cogroup_lists(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per key of either side with the sorted list of each side's values.

    Every row contributes its value, null included (sorted last); a value is
    wrapped in a struct while collecting because ``collect_list`` skips nulls.
    Each side is grouped before the join, so the full outer join matches one
    row per key and cannot fan out.
    """
    lt = left.schema[left_value].dataType
    rt = right.schema[right_value].dataType

    def values(df: DataFrame, col: str, name: str) -> DataFrame:
        wrapped = F.collect_list(F.struct(F.col(col).alias("v")))
        return df.groupBy(key).agg(F.array_sort(F.transform(wrapped, lambda s: s["v"])).alias(name))

    lg = values(left, left_value, left_name)
    rg = values(right, right_value, right_name)
    return lg.join(rg, key, "full").select(
        key,
        F.coalesce(F.col(left_name), F.array().cast(ArrayType(lt))).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(ArrayType(rt))).alias(right_name),
    )


def covers_all(
    facts: DataFrame, required: DataFrame, group: str, subject: str, item: str
) -> DataFrame:
    """Relational division: (group, subject) pairs whose facts cover every required item.

    ``required`` holds (group, item); ``facts`` holds (group, subject, item).
    Facts are first restricted to required items with a semi join, so that
    comparing the number of distinct items per pair with the number required
    per group is exact set containment. A null item is no item and is never
    required; a fact without a subject names nobody and is left out.
    """
    need = required.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(group, item).distinct()
    n_need = need.groupBy(group).agg(F.count(F.lit(1)).alias("_need"))
    have = (
        facts.where(F.col(subject).isNotNull())
        .select(group, subject, item)
        .distinct()
        .join(need, [group, item], "left_semi")
        .groupBy(group, subject)
        .agg(F.count(F.lit(1)).alias("_have"))
    )
    return have.join(n_need, group).where(F.col("_have") == F.col("_need")).select(group, subject)


def all_neighbors_match(
    rows: DataFrame,
    edges: DataFrame,
    node: str,
    neighbor: str,
    at: Sequence[str],
    cond: Column,
) -> DataFrame:
    """Rows meeting ``cond`` whose node has neighbours, all meeting ``cond`` at the same ``at``.

    ``edges`` holds (node, neighbor) pairs. A node without neighbours never
    qualifies; repeated rows stay repeated.

    The rows are read once. Those that meet ``cond`` become one row per node and
    instant, which goes to the nodes that list it and, with its contents, to the
    node itself. There the neighbours that came are counted.
    """
    at = list(at)
    pairs = edges.where(F.col(node).isNotNull() & F.col(neighbor).isNotNull()).select(node, neighbor).distinct()
    listed = pairs.groupBy(node).agg(F.collect_set(neighbor).alias("_listed"))
    watched = listed.select(
        F.col(node).alias("_node"),
        F.size("_listed").alias("_degree"),
        F.explode(F.array_union("_listed", F.array(node))).alias(node),
        "_listed",
    ).withColumn("_is_listed", F.array_contains("_listed", F.col(node))).drop("_listed")
    met = rows.where(cond).groupBy(node, *at).agg(F.collect_list(F.struct(*rows.columns)).alias("_rows"))
    own = F.when(F.col("_node") == F.col(node), F.col("_rows"))
    complete = (
        met.join(watched, node)
        .select("_node", *at, "_degree", "_is_listed", own.alias("_own"))
        .groupBy("_node", *at)
        .agg(F.max("_degree").alias("_degree"), F.count_if("_is_listed").alias("_met"), F.first("_own", ignorenulls=True).alias("_own"))
        .where(F.col("_met") == F.col("_degree"))
    )
    return complete.select(F.inline("_own"))


def left_anti_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` equal to no row of ``b``; the others keep their repeats.

    Columns compare null-safely, as a set difference does, but unlike
    ``subtract`` the remaining duplicates are not collapsed.
    """
    cond = [a[c].eqNullSafe(b[c]) for c in a.columns]
    return a.join(b, cond, "left_anti")
