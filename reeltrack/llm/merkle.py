"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each row.

The leaves of each group stand in order, and every ``FANOUT`` nodes next to each other become
their parent, until one node per group is left; the groups' nodes give the root in the same way.
Each parent is one row of a pivot: conditional aggregates put its children into one column for
each slot. Joined, these columns are what the parent's digest is taken of, and without a
child's own slot they are the siblings that its proof needs.

Proofs are handed down from the root: each parent passes its own on to its children. So a level
costs one join of its own size, and only the last one is as long as the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.llm.staging import stage

FANOUT = 8
_SLOTS = [f"slot_{i}" for i in range(FANOUT)]


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row's values. Each goes in with its length, so no two rows read the same:
    byte count, colon and value, or a hyphen for null."""
    text = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with each row's place in its group (``pos``, from 0) and the group's size (``n``).
    Rows are sorted in ranges, and a range's places start where the one before it ended; so a
    group may span many tasks."""
    ranged = (rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
              .withColumn("id", F.monotonically_increasing_id()))  # the partition stands above bit 33
    ranged = stage(ranged, "manifest-order").withColumn("part", F.shiftright("id", 33))
    whole = Window.partitionBy("group")
    runs = (ranged.groupBy("group", "part").agg(F.min("id").alias("first"), F.count("*").alias("size"))
            .select("group", "part", "first", F.sum("size").over(whole).alias("n"),
                    (F.sum("size").over(whole.orderBy("part")) - F.col("size")).alias("before")))
    return (ranged.join(runs, ["group", "part"])
            .withColumn("pos", F.col("id") - F.col("first") + F.col("before")).drop("id", "part", "first", "before"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per run of siblings: the children by slot, and the parent's digest."""
    child = F.struct("hash", *[c for c in nodes.columns if c not in ("group", "pos", "n", "hash")])
    slots = [F.first(F.when(F.col("pos") % FANOUT == i, child), ignorenulls=True).alias(s) for i, s in enumerate(_SLOTS)]
    joined = [F.coalesce(F.col(s)["hash"], F.lit("")) for s in _SLOTS]
    return (nodes.groupBy("group", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n"))
            .agg(*slots).withColumn("hash", digest(*joined)))


def _children(parents: DataFrame) -> DataFrame:
    """Each child of ``parents``, its siblings put before its parent's proof."""
    joined = lambda slots: F.concat(F.lit(""), *[F.coalesce(F.col(s)["hash"], F.lit("")) for s in slots])
    each = F.array(*[F.when(F.col(s).isNotNull(), F.struct(
        F.lit(i).alias("slot"), F.col(s).alias("node"), joined(_SLOTS[:i]).alias("before"), joined(_SLOTS[i + 1 :]).alias("after")))
        for i, s in enumerate(_SLOTS)])
    others = [c for c in parents.columns if c not in ("pos", "n", "hash", "proof", *_SLOTS)]
    return (parents.withColumn("child", F.explode(F.array_compact(each)))
            .select(*others, (F.col("pos") * FANOUT + F.col("child.slot")).alias("pos"), "child.node.*",
                    F.concat(F.array(F.struct("child.before", "child.after")), "proof").alias("proof")))


def _grown(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of each group (``group``, ``hash``), and the levels of parents below, the
    lowest first. Groups of one node have no parents."""
    levels, tops = [], nodes.where("n = 1").select("group", "hash")
    left = nodes.where("n > 1")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(stage(_parents(left), "manifest-level"))
        tops = tops.unionByName(levels[-1].where("n = 1").select("group", "hash"))
        left = levels[-1].where("n > 1").select("group", "pos", "n", "hash")
        most = -(-most // FANOUT)
    return tops, levels


def _proven(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with their proofs, those of ``tops`` (by group, with further columns) included."""
    given = [c for c in tops.columns if c != "group"]
    lone = nodes.where("n = 1").join(tops, "group").drop("pos", "n")
    found = None
    for level in reversed(levels):
        top = level.where("n = 1").join(tops, "group")
        if found is not None:
            below = level.where("n > 1").join(found.select("group", "pos", *given), ["group", "pos"])
            top = top.unionByName(below.select(*top.columns))
        found = _children(top)
    return lone if found is None else lone.unionByName(found.select(*lone.columns))


def manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Prove every row of ``leaves``, which has its digest in ``leaf``.

    Rows stand by ``order`` within their ``group``, equal ones by digest; nulls come first, and a null group is a
    group of its own. Returns all columns of ``leaves`` plus ``subroot`` (the group's node),
    ``root``, and ``proof``: for each level up to the root, the siblings' digests ``before`` and
    ``after`` the row's ancestor. Repeated rows are leaves of their own. An empty table has no
    root and gives an empty result. Columns of ``leaves`` named like the new ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("leaf", "subroot", "root", "proof")]
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # sorts null first
    rows = stage(leaves.select(key.alias("group"), F.col("leaf").alias("hash"), F.struct(*kept).alias("row"),
                               *[F.col(c).alias(f"by_{i}") for i, c in enumerate(order)]), "manifest-leaves")
    by = [f"by_{i}" for i in range(len(order))]
    nodes = _numbered(rows, [*by, "hash"]).drop(*by)
    subroots, levels = _grown(nodes)
    subroots = stage(subroots, "manifest-groups")
    # The groups' nodes are the leaves of one more tree, whose own group has no name.
    ranked = _numbered(subroots.select(F.lit("").alias("group"), "hash", F.col("group").alias("of")), ["of"])
    roots, upper = _grown(ranked)
    proven = _proven(ranked, upper, roots.select("group", F.col("hash").alias("root"), F.expr(
        "CAST(array() AS array<struct<before: string, after: string>>)").alias("proof")))
    tops = stage(proven.select(F.col("of").alias("group"), F.col("hash").alias("subroot"), "root", "proof"), "manifest-proofs")
    out = _proven(nodes, levels, tops)
    return out.select("row.*", F.col("hash").alias("leaf"), "subroot", "root", "proof")
