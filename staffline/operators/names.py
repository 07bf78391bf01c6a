"""Spelling variants of department and job names.

Names are compared through their normal form (NFC, trimmed, inner white space
collapsed, lower case). Near-identical names are linked when their normal
forms are equal or one edit apart, and grouped into connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.names import normal_name
from staffline.operators.cleaning import first_names
from staffline.session import checkpoint_root


def name_variants(landed_dimension: DataFrame, name_column: str) -> DataFrame:
    """Normal forms held by two or more exact names or two or more ids."""
    rows = landed_dimension.filter(
        F.col("id").isNotNull() & F.col(name_column).isNotNull()
    ).select("id", F.col(name_column).alias("name"))
    keyed = rows.distinct().withColumn("normal_name", normal_name(F.col("name")))
    grouped = keyed.groupBy("normal_name").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("id")).alias("ids"),
    )
    return grouped.filter((F.size("names") >= 2) | (F.size("ids") >= 2))


def canonical_ids(landed_dimension: DataFrame, name_column: str) -> DataFrame:
    """Map each id to the smallest id sharing its normal form, and that id's name."""
    firsts = first_names(landed_dimension, name_column).withColumn(
        "normal_name", normal_name(F.col(name_column))
    )
    w = Window.partitionBy("normal_name")
    order = F.struct(F.col("id"), F.col(name_column))
    return firsts.select(
        "id",
        F.min("id").over(w).alias("canonical_id"),
        F.min(order).over(w)[name_column].alias("canonical_name"),
    )


def merged_ids(dimension: DataFrame, name_column: str) -> DataFrame:
    """Each ``id`` whose name has the normal form of a smaller id's name, with the smallest such ``kept_id``."""
    keyed = dimension.select("id", normal_name(F.col(name_column)).alias("normal_name"))
    kept = keyed.groupBy("normal_name").agg(F.min("id").alias("kept_id"))
    return keyed.join(kept, "normal_name").filter("id > kept_id").select("id", "kept_id")


def _deletions(word: F.Column) -> F.Column:
    """Every string made by deleting one character, tagged with its position."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
    return F.transform(
        positions,
        lambda i: F.struct(
            i.alias("pos"),
            F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)).alias("key"),
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member label per node of an undirected graph given as (src, dst) string edges.

    Each round every node takes the smallest label among itself and its
    neighbours, then the label of its label (pointer jumping), so labels
    spread along paths in a number of rounds that grows with the logarithm
    of the path length. The edge list is checkpointed once and every round's
    labels are checkpointed, so plans stay short and a lost executor
    recomputes one round at most.
    """
    checkpoint_root(edges.sparkSession)
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        spread = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("nl"))
        stepped = labels.join(spread, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        target = stepped.select(F.col("node").alias("label"), F.col("label").alias("jl"))
        jumped = stepped.join(target, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("jl"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def name_clusters(kinds: dict[str, DataFrame]) -> DataFrame:
    """Clusters of near-identical names per kind; cluster = smallest name of the component.

    Candidate pairs come from shared keys instead of comparing all pairs: a
    name's normal form, and each one-character deletion of it with its
    position. Same-position deletions link exactly the substitutions; a
    deletion equal to another normal form links exactly the insertions. Each
    key group is linked as a star to its smallest member, which keeps the
    edge count linear in the keys.
    """
    nodes = None
    for kind, df in kinds.items():
        part = df.select(F.lit(kind).alias("kind"), F.col("name")).filter(F.col("name").isNotNull()).distinct()
        nodes = part if nodes is None else nodes.unionByName(part)
    nodes = nodes.withColumn("norm", normal_name(F.col("name"))).withColumn(
        "node", F.concat_ws("\u0000", "kind", "name")
    ).cache()
    norms = nodes.select("kind", "norm").distinct()
    norm_node = F.concat_ws("\u0000", F.lit("#"), "kind", "norm")
    # Each normal form is a hub node of its names.
    to_norm = nodes.select(norm_node.alias("src"), F.col("node").alias("dst"))
    dels = norms.select(
        "kind", "norm", F.explode(_deletions(F.col("norm"))).alias("d")
    ).select("kind", "norm", F.col("d.pos").alias("pos"), F.col("d.key").alias("key"))
    # Substitutions: same deletion at the same position.
    subs = dels.groupBy("kind", "pos", "key").agg(F.min("norm").alias("hub")).join(
        dels, ["kind", "pos", "key"]
    ).select(
        F.concat_ws("\u0000", F.lit("#"), "kind", "hub").alias("src"),
        F.concat_ws("\u0000", F.lit("#"), "kind", "norm").alias("dst"),
    )
    # Insertions: a deletion of one normal form equals another normal form.
    ins = dels.join(
        norms.select("kind", F.col("norm").alias("key")), ["kind", "key"]
    ).select(
        F.concat_ws("\u0000", F.lit("#"), "kind", "key").alias("src"),
        F.concat_ws("\u0000", F.lit("#"), "kind", "norm").alias("dst"),
    )
    edges = to_norm.unionByName(subs).unionByName(ins)
    labels = connected_components(edges)
    named = nodes.join(labels, "node")
    w = Window.partitionBy("kind", "label")
    return named.select("kind", "name", F.min("name").over(w).alias("cluster"))
