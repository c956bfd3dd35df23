"""Near-duplicate documents by a size-aware heavy-light set join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  Documents with the same set are one class, and one of them
stands for it.  Between classes, links are found in two ways:

* small sets emit every two-shingle subset of their prefix, so that only
  sets sharing two rare shingles meet;
* large sets emit the single shingles of their prefix, and the inverted
  lists of those are scanned.

The boundary between small and large is the size at which the estimated cost
of both together (subsets written, list entries written and scanned) is
least.  A set's prefix is its first ``size - overlap + 1`` shingles (one more
for subsets) in an order that puts frequent shingles last: two sets that
reach the threshold always meet there, whatever the order.

Lists are scanned in two steps.  First every document joins the cluster of the
list leader it shares most lists with.  A cluster's texts meet in one task, or
block by block in several, and are compared there as a matrix, so that only
links leave it; groups of near copies end here.  Then the pairs of a list
that have not met and are not connected are compared, so no connection is
missed.  Large sets list a few shingles beyond their prefix; similar sets then
share that many more lists, and pairs that share fewer need no comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.words import mix, shingle_sets
from ledgerline.llm.work import (Workspace, broadcast_if_small, returning_memory, temporary_tables, values,
                                 without_rows)

MIN_PERCENT = 80
WIDTH = 5
#: Shingles are counted in 2**27 places, sent in slices of 2**16.
PLACE_BITS, SLICE_BITS = 27, 16
#: A place is frequent when this many documents more than by chance have a shingle there.
FREQUENT_DOCS = 8
LARGEST_SMALL_SET = 64
#: Large sets list this many shingles beyond their prefix, so that similar sets share as many more.
SPARE_SHINGLES = 9
#: Documents of a cluster that are compared with each other at once.
CLUSTER_BLOCK = 1000
#: Shingles of a cluster whose holders are counted in one matrix product.
COLUMNS = 4096


def _prefix(size, percent: int):
    """Shingles of a set of ``size`` of which one is shared with any set reaching the threshold."""
    return size + (-size * percent) // 100 + 1


def _columns(frames, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t.type) for c, t in zip(frames, schema)], schema=schema)


def _sets(batches, width: int) -> Iterator[tuple[tuple[int, np.ndarray], ...]]:
    """``(id, shingles)`` of every text, a bounded number at a time."""
    for batch in batches:
        yield from batched(zip(batch.column(0).to_pylist(), shingle_sets(values(batch.column(1)), width)), 2000)


def set_keys(texts: DataFrame, width: int) -> DataFrame:
    """``(id, size, set_key)``: the number of shingles and a 128-bit key of the whole set."""
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("set_key", pa.binary())])

    def run(batches):
        for part in _sets(batches, width):
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for _, s in part]
            yield _columns(([i for i, _ in part], [len(s) for _, s in part], keys), schema)

    return texts.mapInArrow(returning_memory(run), "id long, size long, set_key binary")


def _place(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - PLACE_BITS)


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def frequent_places(texts: DataFrame, width: int, percent: int, counted: int) -> np.ndarray:
    """A bit for every place: whether the shingles that hash there occur in many documents.

    Counted over all documents, among the shingles of each that come first
    in hash order, twice as many as its prefix holds: ``counted`` in all.
    Shingles that share a place share its bit, which changes their order but
    loses no pair, so the result has the same size for every corpus.
    """
    slices, places = 1 << (PLACE_BITS - SLICE_BITS), 1 << SLICE_BITS
    schema = pa.schema([("slice", pa.int32()), ("places", pa.binary())])
    chance = counted / (slices * places)
    many = chance + 6 * chance ** 0.5 + FREQUENT_DOCS

    def scatter(batches):
        for part in _sets(batches, width):
            at = np.sort(_place(np.concatenate([s[:2 * _prefix(len(s), percent)] for _, s in part])))
            held, starts = np.unique(at >> np.uint64(SLICE_BITS), return_index=True)
            low = np.split(at.astype(np.uint16), starts[1:]) if len(at) else []
            yield _columns((held.astype(np.int32), [a.tobytes() for a in low]), schema)

    def gather(batches):
        for held, parts in groupby(_rows(batches), itemgetter(0)):
            counts = sum(np.bincount(np.frombuffer(low, np.uint16), minlength=places) for _, low in parts)
            yield _columns(([held], [np.packbits(counts >= many).tobytes()]), schema)

    columns = "slice int, places binary"
    found = (texts.mapInArrow(returning_memory(scatter), columns).repartition("slice").sortWithinPartitions("slice")
             .mapInArrow(returning_memory(gather), columns).toArrow())
    bits = np.zeros((slices, places // 8), np.uint8)
    for held, packed in zip(found.column(0).to_pylist(), found.column(1).to_pylist()):
        bits[held] = np.frombuffer(packed, np.uint8)
    return bits.ravel()


def small_set_limit(sizes: dict[int, int], percent: int, scanned_per_entry: float) -> int:
    """The largest size to join by subsets, at least total cost; ``sizes`` counts sets by size."""
    def subsets(n):
        m = min(n, _prefix(n, percent) + 1)
        return m * (m - 1) // 2

    best, best_cost = 1, None
    for limit in range(1, LARGEST_SMALL_SET + 1):
        cost = sum(count * ((subsets(n) if 1 < n <= limit else 0)
                            + (_prefix(n, percent) * (1 + scanned_per_entry)
                               if n * 100 >= percent * (limit + 1) else 0))
                   for n, count in sizes.items())
        if best_cost is None or cost < best_cost:
            best, best_cost = limit, cost
    return best


def _in_order(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    at = _place(shingles)
    late = (frequent[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128).astype(bool)
    return np.concatenate((shingles[~late], shingles[late]))


def list_entries(texts: DataFrame, width: int, percent: int, frequent: np.ndarray,
                 limit: int) -> DataFrame:
    """``(key, id, size)``: odd keys are subsets of small sets, even keys single shingles."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("size", pa.int32())])
    one = np.uint64(1)

    def keys(s):
        n = len(s)
        ordered = _in_order(s, shared.value)
        out = []
        if 1 < n <= limit:
            head = ordered[:min(n, _prefix(n, percent) + 1)]
            a, b = np.triu_indices(len(head), 1)
            low, high = np.minimum(head[a], head[b]), np.maximum(head[a], head[b])
            out.append(mix(low * np.uint64(3) + high) | one)
        if n > 1 and n * 100 >= percent * (limit + 1):
            m = min(n, _prefix(n, percent) + SPARE_SHINGLES)
            out.append(ordered[:m] & ~one)
        return np.concatenate(out) if out else s[:0]

    def run(batches):
        for part in _sets(batches, width):
            out = [keys(s) for _, s in part]
            counts = [len(k) for k in out]
            yield _columns((np.concatenate(out).view(np.int64),
                            np.repeat([i for i, _ in part], counts),
                            np.repeat([len(s) for _, s in part], counts)), schema)

    return texts.mapInArrow(returning_memory(run), "key long, id long, size int")


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``(i, j)``, ``j < i``, that connect the same sets as all similar pairs do."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    held = counts[codes] > 1
    owner, codes = np.repeat(np.arange(n), sizes)[held], shared[codes[held]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    common = np.zeros((n, n), np.float32)
    edges = np.searchsorted(codes, np.arange(0, (codes[-1] + 1 if len(codes) else 0) + COLUMNS, COLUMNS))
    for first, (a, b) in enumerate(zip(edges, edges[1:])):
        holds = np.zeros((n, min(COLUMNS, int(codes[b - 1]) - first * COLUMNS + 1)), np.float32)
        holds[owner[a:b], codes[a:b] - first * COLUMNS] = 1
        common += holds @ holds.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    label = np.arange(n)
    while True:
        least = np.where(similar, label[None], n).min(axis=1)
        if (least >= label).all():
            return [(i, int(k)) for i, k in enumerate(label) if k < i]
        label = np.minimum(least, label)


def cluster_links(texts: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """``(a, b)`` links that connect what is similar within each cluster of ``(id, cluster)`` rows.

    A cluster of more than ``CLUSTER_BLOCK`` texts is dealt out in blocks, every two of which meet in a task.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: j != F.col("own"))
    one = clusters.join(F.broadcast(sizes), "cluster", "left_anti").withColumn("block", F.lit(0).cast("long")).withColumn(
        "with", F.lit(0).cast("long"))
    more = (clusters.join(F.broadcast(sizes), "cluster").withColumn("own", own)
            .withColumn("other", F.explode(others))
            .select("id", "cluster", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("with")))
    meeting = ["cluster", "block", "with"]
    places = one.select("id", *meeting).unionByName(more)

    def run(batches):
        for _, rows in groupby(_rows(batches), itemgetter(0, 1, 2)):
            ids, bodies = zip(*(row[3:] for row in rows))
            links = linked_sets(list(shingle_sets(list(bodies), width)), percent) if len(ids) > 1 else []
            yield _columns(([ids[i] for i, _ in links], [ids[j] for _, j in links]), schema)

    return (texts.join(broadcast_if_small(places, places.count(), 60), "id").select(*meeting, "id", "body").repartition(*meeting)
            .sortWithinPartitions(*meeting).mapInArrow(returning_memory(run), "a long, b long"))


def _similar(texts: DataFrame, pairs: DataFrame, width: int, percent: int,
             work: Workspace) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets reach the threshold."""
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches):
        for part in _sets(batches, width):
            bounds = np.cumsum([0, *(len(s) for _, s in part)], dtype=np.int32)
            values = pa.array(np.concatenate([s for _, s in part]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in part], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds), values)], schema=schema)

    pairs = work.save(pairs, "pairs")
    ids = work.save(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "ids")
    sets = work.save(
        texts.join(broadcast_if_small(ids, ids.count(), 40), "id", "left_semi")
        .mapInArrow(returning_memory(run), "id long, shingles array<long>"), "sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return work.save(both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common))
                     .select("a", "b"), "similar")


def _sizes_fit(a: str, b: str, percent: int):
    return (100 * F.least(a, b) >= percent * F.greatest(a, b))


def _by_subset() -> Column:
    """Whether a list's key is a subset of small sets, not a single shingle."""
    return F.col("key").bitwiseAND(F.lit(1)) == 1


def _lists_needed(size, percent: int) -> Column:
    """Single-shingle lists that a set of this size shares with any larger one it is similar to."""
    return F.least(F.lit(1 + SPARE_SHINGLES), F.ceil(size * percent / 100))


def _in_enough_lists(lists: DataFrame, percent: int) -> DataFrame:
    """The entries of sets that are in as many lists as a link takes."""
    own = Window.partitionBy("id", _by_subset())
    needed = F.when(_by_subset(), 1).otherwise(_lists_needed(F.col("size"), percent))
    return lists.withColumn("entries", F.count("*").over(own)).where(F.col("entries") >= needed).drop("entries")


def _candidates(entries: DataFrame, percent: int, limit: int) -> DataFrame:
    """``(a, b, shared)`` from ``(key, a, size_a, b, size_b)``: pairs meeting in as many lists as similar sets must."""
    larger = F.greatest("size_a", "size_b")
    needed = F.when(larger <= limit, 1).otherwise(_lists_needed(larger, percent))
    return (entries.where(_sizes_fit("size_a", "size_b", percent) & (_by_subset() == (larger <= limit)))
            .groupBy("a", "b").agg(F.count("*").alias("shared"), F.first(needed).alias("needed"))
            .where("shared >= needed").select("a", "b", "shared"))


def _adopted(lists: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """``(id, cluster)`` for sets outside all clusters: the one whose lists they are in most, if in enough."""
    single = lists.where(~_by_subset()).select("key", "id", "size").join(
        broadcast_if_small(clusters, clusters.count(), 40), "id", "left")
    inside = single.where("cluster IS NOT NULL").select("key", "cluster").distinct()
    met = single.where("cluster IS NULL").drop("cluster").join(inside, "key").groupBy("id", "cluster").agg(
        F.count("*").alias("shared"), F.first("size").alias("size"))
    return met.where(F.col("shared") >= _lists_needed(F.col("size"), percent)).groupBy("id").agg(
        F.max_by("cluster", F.struct("shared", -F.col("cluster"))).alias("cluster"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = WIDTH, percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs``: ``id_col, n_shingles, component_id``.

    Documents link when ``100 * common shingles >= percent * all shingles``
    of both (``percent`` over 50).  ``component_id`` is the smallest id that
    links reach, the document's own included.  A text of fewer than
    ``width`` words has its whole word sequence as its only shingle; a null
    or blank text has none and links with nothing.  Ids are integers; rows
    without one are left out, and repeated rows are copies.  Other columns
    are not read.
    """
    if percent <= 50:
        raise ValueError("percent must be over 50")
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("body")).where("id IS NOT NULL")
    keyed = work.save(set_keys(texts, width), "set-keys")
    classes = (keyed.where("size > 0").groupBy("set_key", "size")
               .agg(F.min("id").alias("class_id")))
    members = work.save(
        keyed.join(classes, ["set_key", "size"], "left")
        .select("id", "size", F.coalesce("class_id", "id").alias("class_id")), "members")
    copies = members.where("id != class_id OR size < 2").select("id").distinct()
    singles = texts.join(broadcast_if_small(copies, copies.count(), 40), "id", "left_anti")

    prefix = 2 * (F.col("size") + F.floor(-F.col("size") * percent / 100) + 1)
    counted = members.where("id = class_id").agg(F.sum(F.least("size", prefix))).first()[0] or 0
    frequent = frequent_places(singles, width, percent, counted)
    histogram = {r["size"]: r["n"] for r in members.where("id = class_id").groupBy(
        F.least("size", F.lit(4 * LARGEST_SMALL_SET)).alias("size")).agg(
            F.count("*").alias("n")).collect()}
    limit = small_set_limit(histogram, percent, scanned_per_entry=1.0)
    # Sets of like size have a leader of their own: others could not be similar to it.
    by_key = Window.partitionBy("key")
    by_size = Window.partitionBy("key", F.floor(F.log("size") / F.log(F.lit(100 / percent))))
    lists = work.save(
        list_entries(singles, width, percent, frequent, limit)
        .withColumn("entries", F.count("*").over(by_key))
        .withColumn("lead", F.min(F.struct("id", "size")).over(by_size))
        .where("entries > 1").drop("entries"), "lists")

    led = lists.where(F.col("id") != F.col("lead.id")).select(
        "key", F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("lead.id").alias("b"),
        F.col("lead.size").alias("size_b"))
    nearest = work.save(_candidates(led, percent, limit).groupBy("a").agg(
        F.max_by("b", F.struct("shared", -F.col("b"))).alias("cluster")).withColumnRenamed("a", "id"), "nearest")
    # A leader with a leader of its own takes its cluster along.
    above = nearest.select(F.col("id").alias("cluster"), F.col("cluster").alias("above"))
    nearest = work.save(nearest.join(above, "cluster", "left").select(
        "id", F.coalesce("above", "cluster").alias("cluster")), "clusters")
    leaders = nearest.select(F.col("cluster").alias("id"), "cluster").distinct()
    nearest = work.save(nearest.unionByName(
        _adopted(lists, nearest.unionByName(leaders).dropDuplicates(["id"]), percent)), "adopted")
    links = work.save(cluster_links(singles, nearest.unionByName(leaders), width, percent), "cluster-links")
    joined = work.save(components(links, work), "components")

    placed = (lists.join(broadcast_if_small(joined, joined.count(), 40), "id", "left")
              .join(broadcast_if_small(nearest, nearest.count(), 40), "id", "left").select(
        "key", "id", "size", F.coalesce("component", "id").alias("component"), F.coalesce("cluster", "id").alias("cluster")))
    for _ in range(2):
        for column in ("component", "cluster"):
            placed = placed.withColumn("lowest", F.min(column).over(by_key)).withColumn(
                "highest", F.max(column).over(by_key)).where("lowest < highest").drop("lowest", "highest")
        placed = work.save(_in_enough_lists(placed, percent), "open-lists")
    x, y = (placed.select("key", F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in (
        "size", "component", "cluster"))) for side in "ab")
    apart = "component_a < component_b AND cluster_a != cluster_b AND cluster_a != b AND cluster_b != a"
    rest = _candidates(x.join(y, "key").where(apart), percent, limit).select("a", "b")
    links = links.unionByName(_similar(singles, rest, width, percent, work))
    joined = work.save(components(links, work), "components")

    return members.join(joined.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component", "class_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = WIDTH, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one row, of the smallest id, of each group of near duplicates.

    Rows may share an id; one without an id stays only if its whole group has none.
    Null and blank texts all stay; an empty table stays empty.
    """
    work = Workspace(docs.sparkSession, "near-duplicates-drop")
    keyed, key = work.with_row_key(docs)
    with temporary_tables():
        found = near_duplicates(keyed, key, text_col, width, percent).where(F.col("n_shingles") > 0)
        groups = work.save(found.select(key, "component_id"), "groups")
    shared = work.save(groups.groupBy("component_id").count().where("count > 1").select("component_id"), "shared")
    members = work.save(
        groups.join(broadcast_if_small(shared, shared.count(), 40), "component_id", "left_semi")
        .join(keyed.select(key, F.col(id_col).alias("id")), key), "members")
    first = F.struct(F.col("id").isNull(), F.col("id"), F.col(key))
    stays = work.save(members.groupBy("component_id").agg(F.min(first)[key].alias(key)).select(key), "stays")
    dropped = work.save(members.select(key).join(broadcast_if_small(stays, stays.count(), 40), key, "left_anti"), "dropped")
    return without_rows(keyed, key, dropped)
