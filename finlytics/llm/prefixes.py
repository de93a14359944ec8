"""The tree of shared beginnings of conversations, built in double arrays.

A node stands for the first d turns that one or more conversations have in common; the root has
none. The tree tells how much a cache of common beginnings would save, and where conversations
branch.

1. Each conversation becomes a path of 16-byte digests, one for each turn's role and text. Equal
   conversations are counted once, and the numbers of those that end at a node are hashed in order
   as a stream, so a conversation with many copies never has to fit into memory.
2. The distinct paths are dealt to shards in sorted order. A shard thus holds whole branches, also
   if all conversations begin alike, and shares only the nodes along its two edges with others.
3. A shard numbers its turns and packs its tree into two arrays: turn t leads from cell s to cell
   ``base[s] + t``, if ``check`` there is s. Every path is followed through the arrays to count it.
4. All counts are sums over shards, as each shared node is new in only one of them. The nodes
   along the edges are added up by the digest of their path.

Turns are ordered by number, null first; turns with the same number by their digest. A null role
or text counts as empty. Rows without a conversation are left out. Repeated rows are turns of
their own. A conversation is handled as a whole, at about 100 bytes for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlytics.llm.storage import saved

DIGEST = 16
SHARD_TURNS = 1 << 17
#: Conversation numbers that are joined into one text before hashing.
ID_BLOCK = 4096
TRIES = 64

NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_chars long, ends_sha256 string")


class DoubleArray:
    """A tree over numbered turns in the arrays ``base`` and ``check``; cell 0 is the root."""

    def __init__(self):
        self.base, self.check, self.free = [0], [-1], 1

    def add(self, cell: int, turns: list[int]) -> list[int]:
        """Cells for the children of ``cell``, at the first place where all of them are free."""
        low, at = min(turns), self.free
        size = len(self.check)
        while any(at + turn - low < size and self.check[at + turn - low] is not None for turn in turns):
            at += 1
            if at - self.free > TRIES:
                self.free = at  # few cells are left below, so later searches begin here
        cells = [at + turn - low for turn in turns]
        more = max(cells) + 1 - size
        if more > 0:
            self.base += [0] * more
            self.check += [None] * more
        self.base[cell] = at - low
        for child in cells:
            self.check[child] = cell
        return cells

    def child(self, cell: int, turn: int | None) -> int | None:
        """The cell that the turn leads to."""
        if turn is None:
            return None
        at = self.base[cell] + turn
        return at if 0 < at < len(self.check) and self.check[at] == cell else None


def _split(path: bytes) -> list[bytes]:
    return [path[i:i + DIGEST] for i in range(0, len(path), DIGEST)]


def _packed(paths: list[list[bytes]]) -> tuple[DoubleArray, dict[bytes, int], list[int]]:
    """The tree of sorted, distinct paths, the numbers of their turns, and its cells from the top."""
    tree, numbers, cells = DoubleArray(), {}, [0]
    waiting = [(0, 0, len(paths), 0)]
    while waiting:
        cell, start, stop, depth = waiting.pop()
        if start < stop and len(paths[start]) == depth:
            start += 1
        turns, ranges = [], []
        while start < stop:
            key, begin = paths[start][depth], start
            while start < stop and paths[start][depth] == key:
                start += 1
            turns.append(numbers.setdefault(key, len(numbers)))
            ranges.append((begin, start))
        if turns:
            children = tree.add(cell, turns)
            cells += children
            waiting += [(child, *part, depth + 1) for child, part in zip(children, ranges)]
    return tree, numbers, cells


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of a shard; ``edge`` marks the last path before it and the first one after it."""
    rows = sorted(shard.to_pylist(), key=lambda row: row["path"])
    own = [row for row in rows if row["edge"] == 0]
    paths = [_split(row["path"]) for row in own]
    tree, numbers, cells = _packed(paths)
    size = len(tree.check)
    depth, length, convs, least = [0] * size, [0] * size, [0] * size, [None] * size
    ends: list[str | None] = [None] * size
    for row, path in zip(own, paths):
        cell, n, conv = 0, row["n_convs"], row["conv_id"]
        for place in range(len(path) + 1):
            if place:
                cell = tree.child(cell, numbers[path[place - 1]])
                depth[cell], length[cell] = place, row["sizes"][place - 1]
            convs[cell] += n
            if least[cell] is None or conv < least[cell]:
                least[cell] = conv
        ends[cell] = row["ends_sha256"]

    keys: list[bytes | None] = [None] * size  # of nodes that other shards hold as well
    new, childless = [True] * size, [True] * size
    for row in rows:
        if row["edge"] == 0:
            continue
        cell, digest, path = 0, hashlib.md5(), _split(row["path"])
        for place in range(len(path) + 1):
            keys[cell] = digest.digest()
            new[cell] = new[cell] and row["edge"] > 0
            if place == len(path):
                break
            digest.update(path[place])
            further = tree.child(cell, numbers.get(path[place]))
            if further is None:
                childless[cell] = False
                break
            cell = further

    children, leaves, chars = [0] * size, [0] * size, [0] * size
    for cell in reversed(cells):
        leaves[cell] += childless[cell]
        chars[cell] += (convs[cell] - new[cell]) * length[cell]
        parent = tree.check[cell]
        if parent >= 0:
            childless[parent] = False
            children[parent] += new[cell]
            leaves[parent] += leaves[cell]
            chars[parent] += chars[cell]
    parents = [tree.check[cell] for cell in cells]
    above = [None if parent < 0 else keys[parent] for parent in parents]
    columns = [
        [keys[cell] for cell in cells], above, [least[cell] for cell in cells], [depth[cell] for cell in cells],
        [None if parent < 0 or key else least[parent] for parent, key in zip(parents, above)],
        *[[values[cell] for cell in cells] for values in (convs, children, leaves, chars, ends)]]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
    names = [column.split()[0] for column in NODES.split(", ")]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its sorted blocks of conversations, with a hash of them all."""
    schema = pa.schema({"path": pa.binary(), "sizes": pa.list_(pa.int64()), "conv_id": pa.int64(),
                        "n_convs": pa.int64(), "ends_sha256": pa.string()})
    current, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is not None and row["path"] == current["path"]:
                digest.update(b",")
                current["n_convs"] += row["n_convs"]
            else:
                if current is not None:
                    done.append(current | {"ends_sha256": digest.hexdigest()})
                current, digest = row, hashlib.sha256()
            digest.update(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current | {"ends_sha256": digest.hexdigest()}], schema)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct path with its text lengths, conversations and a hash of their numbers."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("turn"),
                    F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("key"),
                    F.length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(
            "conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    convs = (rows.where("conv_id is not null").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
             .select(F.col("conv_id").cast("long").alias("conv_id"),
                     F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes")))
    blocks = (convs.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.any_value("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
                   F.count("*").alias("n_convs"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        _hashed, "path binary, sizes array<long>, conv_id long, n_convs long, ends_sha256 string")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None,
                          shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the tree of conversations' beginnings.

    ``turns`` has the columns conv_id, turn, role and text. ``conversations`` may add conv_ids
    that have no turns; they end at the root. A node has the columns

    - conv_id, depth: its smallest conversation and its number of turns, which identify it,
    - parent_conv_id: the conv_id of the node above, null for the root,
    - n_convs, n_children, n_leaves: conversations that begin so, nodes right below, and nodes
      without children in its subtree, itself included,
    - saved_chars: characters that need not be stored again in its subtree, for each node those of
      its last text times its conversations less one,
    - ends_sha256: hash of the comma-joined numbers of the conversations that end there.

    Without conversations there are no nodes.
    """
    paths = saved(_paths(turns, conversations), "conversation-paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    dealt = saved(paths.repartitionByRange(max(1, -(-total // shard_turns)), "path")
                  .select(F.spark_partition_id().alias("shard"), F.lit(0).alias("edge"), "*"), "prefix-shards")
    # One row for each shard, so the order over all of them stays small.
    order = Window.orderBy("shard")
    edges = dealt.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    edges = edges.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    edges = edges.select("shard", F.explode(F.array(
        F.struct(F.lit(-1).alias("edge"), F.col("before").alias("path")),
        F.struct(F.lit(1).alias("edge"), F.col("after").alias("path")))).alias("next"))
    nodes = saved(dealt.unionByName(edges.select("shard", "next.*").where("path is not null"), allowMissingColumns=True)
                  .groupBy("shard").applyInArrow(_shard_nodes, NODES), "prefix-nodes")
    shared = saved(nodes.where("key is not null").groupBy("key").agg(
        F.any_value("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        F.any_value("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")],
        F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = nodes.where("key is null").unionByName(shared)
    placed = (below.where("parent_key is not null").join(above, "parent_key")
              .withColumn("parent_conv_id", F.col("above")).select(nodes.columns))
    return below.where("parent_key is null").unionByName(placed).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
