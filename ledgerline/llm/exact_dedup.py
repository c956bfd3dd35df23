"""Exact duplicates by distributed radix partitioning on successive bytes.

Documents start in one group.  Each level splits every open group by the
next run of bytes (the level's digit); a group is done when it holds one
document, or when its texts have ended, which makes them equal.  Digits are
compared as bytes, so equality never rests on a digest.  Digits widen from
level to level, so the number of levels grows with the logarithm of the
longest text that is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import Workspace, broadcast_if_small, temporary_tables, without_rows

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 8


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                first_digit: int = FIRST_DIGIT_BYTES, growth: int = DIGIT_GROWTH) -> DataFrame:
    """Per input row: ``id_col, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among rows of the same text.  A null text
    counts as empty.  Rows that repeat both id and text count in
    ``group_size`` and share one verdict.  A null id is smaller than any
    other.  Other columns of ``docs`` are not read.  An empty table gives an
    empty result.

    A group's rows are counted with a map-side partial aggregate, and its
    verdict reaches its rows by a join that adaptive execution can split, so
    one text may hold any share of the rows.
    """
    work = Workspace(docs.sparkSession, "exact-dedup")
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body"))
    open_rows = texts.select("id", F.lit(0).cast("long").alias("node"),
                             F.sha2("body", 256).alias("sha"), F.col("body").alias("rest"))
    width, level, finished = first_digit, 0, []
    while True:
        split = open_rows.select(
            "id", "node", "sha", F.substring("rest", 1, width).alias("digit"),
            F.expr(f"substring(rest, {width + 1})").alias("rest"))
        groups = (split.groupBy("node", "digit")
                  .agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
                  .where("group_size > 1"))
        groups = work.save(groups.withColumn("child", F.monotonically_increasing_id()), "groups")
        shared = broadcast_if_small(groups, groups.count(), width + 80)
        rows = work.save(
            split.join(shared, ["node", "digit"])
            .select("id", "sha", "group_size", "keep_id", F.col("child").alias("node"),
                    (F.length("digit") < width).alias("ended"), "rest"), f"level{level}")
        finished.append(rows.where("ended").select("id", "sha", "group_size", "keep_id"))
        open_rows = rows.where("NOT ended").select("id", "node", "sha", "rest")
        if open_rows.isEmpty():
            break
        width, level = width * growth, level + 1

    members = finished[0]
    for more in finished[1:]:
        members = members.unionByName(more)
    members = members.groupBy("id", "sha").agg(
        F.first("group_size").alias("group_size"), F.first("keep_id").alias("keep_id"))
    members = members.select(F.col("id").alias("member"), F.col("sha").alias("member_sha"),
                             "group_size", "keep_id", F.lit(True).alias("found"))
    digests = texts.select("id", F.sha2("body", 256).alias("sha"))
    keep = F.when(F.col("found"), F.col("keep_id")).otherwise(F.col("id"))
    return (digests.join(members, F.col("id").eqNullSafe(F.col("member"))
                         & (F.col("sha") == F.col("member_sha")), "left")
            .select(F.col("id").alias(id_col), keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    keep.eqNullSafe(F.col("id")).alias("kept"), F.col("sha").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, of the largest id.

    Rows may share an id or have none; all columns stay as they are.  A null
    text counts as empty; an empty table stays empty.
    """
    work = Workspace(docs.sparkSession, "exact-dedup-drop")
    keyed, key = work.with_row_key(docs)
    rows = keyed.select(F.struct(F.col(id_col).alias("id"), F.col(key).alias("row")).alias("id"), F.col(text_col).alias("text"))
    with temporary_tables():
        dropped = work.save(copy_groups(rows, "id", "text").where("NOT kept").select(F.col("id.row").alias(key)), "dropped")
    return without_rows(keyed, key, dropped)
