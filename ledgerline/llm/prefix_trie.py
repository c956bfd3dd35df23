"""The trie of turns that conversations share from their start.

Every distinct turn (role and text) has a fixed-width big-endian id, and a
conversation is the string of its turns' ids.  Equal conversations are
counted first.  The distinct strings are range-partitioned in order, and each
task builds adaptive radix trees over runs of them.  Radix nodes at whole
turns are the trie's nodes.

Most nodes lie whole in one tree.  Those that the first or last conversation
of a run may share with the neighbouring run are reported in part, and the
parts, a small table, are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import radix_tree
from ledgerline.llm.work import Workspace, broadcast_if_small

#: Bytes of a turn's id.
WIDTH = 16
#: A tree takes up to this many distinct conversations and bytes of their ids.
TREE_KEYS, TREE_BYTES = 20_000, 16 << 20
#: Conversations that share this many turns from their start go to one task.
EDGE_TURNS = 1024
#: Members listed in one piece agree in all but this many low bits.
LISTED_BITS = 16

_NODE = pa.schema([
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("text_bytes", pa.int64()), ("parent", pa.binary()), ("path", pa.list_(pa.binary()))])
_NODE_COLUMNS = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                 "saved_tokens long, ends_sha256 string, text_bytes long, parent binary, path array<binary>")
_NOBODY = hashlib.sha256(b"").hexdigest()


def conversation_keys(turns: DataFrame, conversations: DataFrame | None, id_col: str) -> DataFrame:
    """``(id, key, sizes)``: each conversation's turn ids as one string, and its texts' UTF-8 sizes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col("turn").cast("long").alias("turn"), F.substring(digest, 1, 2 * WIDTH).alias("digest"),
                 F.octet_length(text).cast("long").alias("size")).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")).distinct(),
                                allowMissingColumns=True)
    ordered = rows.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return ordered.select("id", F.unhex(F.array_join("rows.digest", "")).alias("key"), F.col("rows.size").alias("sizes"))


def _member_digests(members: DataFrame) -> DataFrame:
    """``(key_id, ends_sha256)`` from ``(key_id, id)``: a digest of each key's ids, ascending and comma-joined.

    Ids are joined in pieces of near ids, so a key may have any share of them.
    """
    pieces = members.groupBy("key_id", F.shiftright("id", LISTED_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("id")), ",").alias("listed"))
    schema = pa.schema([("key_id", pa.binary()), ("ends_sha256", pa.string())])

    def run(batches):
        current = digest = None
        for batch in batches:
            done = []
            for key, listed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == current:
                    digest.update(b",")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                digest.update(listed.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])],
                                             schema=schema)

    return (pieces.repartition("key_id").sortWithinPartitions("key_id", "piece").select("key_id", "listed")
            .mapInArrow(run, "key_id binary, ends_sha256 string"))


def _runs(batches, tree_keys: int) -> Iterator[tuple[list[tuple], int, int]]:
    """Runs of rows ``(key, sizes, conv_id, n_convs, ends_sha256)`` for one tree each.

    With each come the numbers of turns that its first and its last
    conversation may share with those of other runs.
    """
    run, size, before = [], 0, EDGE_TURNS
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(run) == tree_keys or size >= TREE_BYTES:
                after = radix_tree.shared_bytes(run[-1][0], row[0]) // WIDTH
                yield run, before, after
                run, size, before = [], 0, after
            run.append(row)
            size += len(row[0])
    if run:
        yield run, before, EDGE_TURNS


def _path(key: bytes, turns: int) -> list[bytes]:
    """An id for every start of ``key`` at a whole turn, the empty one first, up to ``turns``."""
    ids = [bytes(WIDTH)]
    for at in range(0, min(len(key), turns * WIDTH), WIDTH):
        ids.append(hashlib.blake2b(ids[-1] + key[at:at + WIDTH], digest_size=WIDTH).digest())
    return ids


class _Branch:
    """What is known of the keys below a place in the tree, and the topmost trie nodes found there."""

    __slots__ = ("low", "count", "row", "nodes")

    def __init__(self):
        self.low, self.count, self.row, self.nodes = None, 0, None, []

    def add(self, other: _Branch) -> None:
        self.low = other.low if self.low is None else min(self.low, other.low)
        self.count += other.count
        self.row = other.row
        self.nodes += other.nodes


def trie_nodes(run: list[tuple], before: int, after: int) -> list[list]:
    """The trie nodes of one run of conversations, as rows of ``_NODE``.

    A node that other runs may share has a ``path``: the ids of the nodes
    from the root to it.  Its children, leaves and savings leave out other
    such nodes and what those report.
    """
    root = radix_tree.Node(b"")
    for i, row in enumerate(run):
        radix_tree.insert(root, row[0], i)
    edges = [(run[i][0], _path(run[i][0], turns)) for i, turns in ((0, before), (-1, after))]
    nodes: list[list] = []
    branches: dict[int, _Branch] = {}
    for node, start, end in radix_tree.bottom_up(root):
        branch = _Branch()
        for below in node.children():
            branch.add(branches.pop(id(below)))
        ends = None
        if node.value is not None:
            _, _, low, count, ends = run[node.value]
            own = _Branch()
            own.low, own.count, own.row = low, count, node.value
            branch.add(own)
        if branch.row is None:
            continue
        key, sizes = run[branch.row][:2]
        first = -1 if node is root else start // WIDTH
        for depth in range(end // WIDTH, first, -1):
            text_bytes = sizes[depth - 1] if depth else 0
            path = next((ids[:depth + 1] for edge, ids in edges
                         if depth < len(ids) and edge[:depth * WIDTH] == key[:depth * WIDTH]), None)
            whole = [n for n in branch.nodes if n[10] is None]
            made = [depth, branch.low, None, branch.count, len(whole), sum(n[5] for n in whole),
                    sum(n[6] for n in whole), ends if depth * WIDTH == end else None, text_bytes, None, path]
            if path is None:
                made[5] = made[5] or 1
                made[6] += (branch.count - 1) * text_bytes
            for below in branch.nodes:
                if path is None:
                    below[2] = branch.low
                else:
                    below[9] = path[-1]
            nodes.append(made)
            branch.nodes = [made]
        branches[id(node)] = branch
    return nodes


def _whole_trie(parts: DataFrame, work: Workspace) -> DataFrame:
    """All nodes, those reported in part put together."""
    edge = parts.where("path IS NOT NULL").withColumn("node", F.element_at("path", -1))
    edge = work.save(edge.groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"),
        F.first("text_bytes").alias("text_bytes"), F.first("path").alias("path")), "edge-nodes")
    n_edge = edge.count()
    parent = F.when(F.col("depth") > 0, F.element_at("path", -2))
    children = edge.groupBy(parent.alias("node")).agg(F.count("*").alias("edge_children"))
    edge = work.save(
        edge.join(children, "node", "left").withColumn("parent", parent)
        .withColumn("n_children", F.col("n_children") + F.coalesce("edge_children", F.lit(0)))
        .withColumn("own_leaves", F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0))
        .withColumn("own_saved", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("text_bytes")), "edge-children")
    below = edge.select(F.explode("path").alias("node"), "own_leaves", "own_saved").groupBy("node").agg(
        F.sum("own_leaves").alias("n_leaves"), F.sum("own_saved").alias("saved_tokens"))
    edge = edge.drop("n_leaves", "saved_tokens").join(below, "node")
    names = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = parts.where("path IS NULL").select(*names, "parent").unionByName(
        edge.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*names, "parent"))
    parents = broadcast_if_small(work.save(edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")),
                                           "parents"), n_edge, 100)
    return nodes.join(parents, "parent", "left").select(*(
        {"parent_conv_id": F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
         "ends_sha256": F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256")}.get(c, F.col(c)) for c in names))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                tree_keys: int = TREE_KEYS) -> DataFrame:
    """One row per distinct start of the conversations in ``turns``, from the empty one (``depth`` 0) on.

    Reads ``id_col, turn, role, text``; a conversation's turns are ordered by
    ``turn``, nulls first, and within the same number in a fixed order.  A
    null role or text counts as empty; rows without an id are left out; other
    columns are not read.  ``conversations`` lists ids that count even
    without turns.  An empty table gives an empty result.

    A node's members are the conversations that start with it.  Returns longs

    * ``conv_id``, the smallest member, with ``depth``, the number of turns;
    * ``parent_conv_id``, the parent's ``conv_id`` (null for the root);
    * ``n_convs`` members, ``n_children`` children, and ``n_leaves`` childless nodes at or below it;
    * ``saved_tokens``, the UTF-8 bytes of text that need not be computed again at or below it;

    and ``ends_sha256``, a digest of the comma-joined ids of the members that end there.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    keyed = work.save(conversation_keys(turns, conversations, id_col)
                      .withColumn("key_id", F.unhex(F.substring(F.sha2("key", 256), 1, 2 * WIDTH))), "keys")
    distinct = keyed.groupBy("key_id").agg(F.min("id").alias("low"), F.count("*").alias("n"))
    repeated = work.save(distinct.where("n > 1"), "repeated")
    shared = broadcast_if_small(repeated, repeated.count(), 80)
    digests = _member_digests(keyed.select("key_id", "id").join(shared.select("key_id"), "key_id", "left_semi"))
    repeated = work.save(repeated.join(digests, "key_id"), "digests")
    keys = (keyed.join(broadcast_if_small(repeated, repeated.count(), 160), "key_id", "left")
            .where("low IS NULL OR id = low")
            .select("key", "sizes", "id", F.coalesce("n", F.lit(1)).alias("n"), F.coalesce(
                "ends_sha256", F.sha2(F.col("id").cast("string").cast("binary"), 256)).alias("ends_sha256")))

    def run(batches):
        for rows, before, after in _runs(batches, tree_keys):
            nodes = trie_nodes(rows, before, after)
            for at in range(0, len(nodes), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*nodes[at:at + 20_000]), _NODE)], schema=_NODE)

    ordered = keys.repartitionByRange(F.substring("key", 1, EDGE_TURNS * WIDTH)).sortWithinPartitions("key")
    parts = work.save(ordered.mapInArrow(run, _NODE_COLUMNS), "nodes")
    return _whole_trie(parts, work)
