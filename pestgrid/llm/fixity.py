"""Fixity audit of archive replicas with Merkle trees.

Every record of a web archive is hashed with its offset. Records of one offset range
form a node, ranges form wider ranges, and an archive's root covers them all. Two
replicas are compared from the roots down: only the children of nodes that differ are
read, so a healthy archive costs one comparison and damage is traced to its records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestgrid.session import fresh_dir

#: Bytes of an archive in one lowest node; each level above covers ``FANOUT`` nodes.
RANGE_BYTES = 1 << 18
FANOUT = 16
#: Levels of ranges under the root: 4 of them split a 1 GB archive to the lowest range.
LEVELS = 4

LEAVES = "archive string, node bigint, offset bigint, digest binary, copies bigint"
NODES = "archive string, node bigint, digest binary, level int"


@dataclass
class Tree:
    """The stored tree of one replica: its record hashes, and its nodes by level."""

    leaves: DataFrame
    nodes: DataFrame


def build_tree(records: DataFrame) -> Tree:
    """Hash a replica: ``archive``, ``offset`` and ``content`` of every record (null counts as a value of its own).

    Repeated rows count as so many copies of a record; the trees of equal record sets
    are equal in whatever order the rows come. The content is read once and not shuffled."""
    spark = records.sparkSession
    path = fresh_dir(spark, "fixity")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.col("offset").cast("string"), F.lit("-")), F.col("content").isNull().cast("string"), "content"), 256))
    (records.select(F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce(F.floor(F.col("offset") / RANGE_BYTES), F.lit(-1)).cast("long").alias("node"),
                    F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"), digest.alias("digest"))
     .groupBy("archive", "node", "offset", "digest").agg(F.count("*").alias("copies"))
     .write.parquet(f"{path}/leaves"))
    leaves = spark.read.schema(LEAVES).parquet(f"{path}/leaves")
    ordered = lambda *parts: F.unhex(F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(*parts)))), 256)).alias("digest")
    level = leaves.groupBy("archive", "node").agg(ordered("offset", F.hex("digest").alias("digest"), "copies"))
    for i in range(LEVELS):
        level.write.parquet(f"{path}/nodes/level={i}")
        below = spark.read.schema("archive string, node bigint, digest binary").parquet(f"{path}/nodes/level={i}")
        # The last round gathers the few widest ranges of an archive under its root.
        parent = F.lit(0).cast("long") if i == LEVELS - 1 else F.floor(F.col("node") / FANOUT)
        level = below.groupBy("archive", parent.alias("parent")).agg(ordered("node", F.hex("digest").alias("digest"))).withColumnRenamed("parent", "node")
    level.write.parquet(f"{path}/nodes/level={LEVELS}")
    return Tree(leaves, spark.read.schema(NODES).parquet(f"{path}/nodes"))


def compare(one: Tree, other: Tree) -> DataFrame:
    """Records that differ: ``archive``, ``offset`` and ``state``: ``changed``, ``missing`` (only in
    ``one``) or ``extra`` (only in ``other``). Equal replicas give no row.

    The few nodes at fault of each level are stored before the next one is read. Where there
    are none the audit ends, and record hashes are read only for the lowest ones."""
    spark = one.nodes.sparkSession
    path = fresh_dir(spark, "fixity-audit")
    nodes = one.nodes.union(other.nodes)
    at_fault = None
    for i in range(LEVELS, -1, -1):
        level = nodes.where(F.col("level") == i)
        if at_fault is not None:
            parent = F.lit(0).cast("long") if i == LEVELS - 1 else F.floor(F.col("node") / FANOUT)
            level = level.withColumn("parent", parent).join(at_fault.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi")
        # Each replica has a node once: it is alone, or the two digests differ.
        differ = (F.count("*") == 1) | (F.min("digest") != F.max("digest"))
        level.groupBy("archive", "node").agg(differ.alias("differ")).where("differ").drop("differ").write.parquet(f"{path}/{i}")
        at_fault = spark.read.schema("archive string, node bigint").parquet(f"{path}/{i}")
        if at_fault.isEmpty():
            return spark.createDataFrame([], "archive string, offset bigint, state string")
    records = one.leaves.withColumn("other", F.lit(False)).union(other.leaves.withColumn("other", F.lit(True)))
    found = lambda side: F.array_sort(F.collect_list(F.when(side, F.struct("digest", "copies"))))
    return (records.join(at_fault, ["archive", "node"], "left_semi").groupBy("archive", "offset")
            .agg(found(~F.col("other")).alias("found_a"), found(F.col("other")).alias("found_b")).where("found_a != found_b")
            .select("archive", "offset", F.when(F.size("found_b") == 0, "missing").when(F.size("found_a") == 0, "extra")
                    .otherwise("changed").alias("state")))
