"""Documents whose word shingles overlap by three quarters or more, joined by parity sketches.

A sketch has one parity bit for every possible code of a shingle, and each shingle of a document
flips its bit. The Hamming distance of two sketches is then never above the number of shingles
that only one of the documents has. With a Jaccard similarity of 0.75 or more that number is at
most a seventh of both sizes together. A sketch is cut into more parts than that, so at least
one part with any bit set is equal in both documents. Parts are sparse and compared by the XOR
of their set bits' codes.

1. Sizes fall into bands that double. Each document writes the keys of its parts for its own
   band, and for the band below if a similar document could lie there. For sets under ``SMALL``
   shingles every part is one shingle, and the least codes suffice to meet any similar set.
2. Equal keys bring documents together. Keys travel packed by bucket; a key that very many
   documents of a slice share is sent on once, with the documents that share it beside it.
3. Only the first of the documents with equal sets goes on. It is compared with the smallest one
   that it meets most often, which settles most near copies, and connected components are formed.
4. Where documents that meet are still in different components, short sketches tell how near
   they can be. Each document is compared with the nearest one, and components are formed anew.
5. Of the documents that meet and are still apart, all pairs count, one for each distinct set.
   The Hamming distance of the short sketches rules out most of them, and the rest are compared.
   No link between different texts is lost that way, and a group of copies never becomes pairs.

Null, empty and blank texts have no shingles and link with nothing. Rows without a doc_id are
returned unlinked. Rows that repeat a doc_id share its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.llm.parts import meeting_in_parts
from finlytics.llm.shingles import mixed, shingle_sets
from finlytics.llm.storage import chunks, saved, table
from finlytics.operators.graph import connected_components

SMALL = 64
BUCKET_DOCS = 4000
#: Keys that a task gathers before it sends them on.
GATHERED = 1 << 19
#: Documents of one slice with the same key from which on only the first travels with the key.
HOT = 50
#: Rows of small groups that are compared in one call.
GROUP_ROWS = 100_000
#: Sketches that are compared at once.
COMPARED_BYTES = 8 << 20
#: From how many rows on, and up to how many documents, overlapping groups are compared as one.
OVERLAP_ROWS, OVERLAP_DOCS = 2000, 8192
NO_ID = np.iinfo(np.int64).min
LOW = np.uint64((1 << 40) - 1)
MEMBER = np.dtype([("gid", "<i8"), ("doc", "<i8"), ("lead", "<i8"), ("size", "<i8"), ("same", "<i8")])


def part_keys(codes: np.ndarray) -> np.ndarray:
    """Keys under which a sorted set of shingle codes meets every similar set."""
    size = len(codes)
    if not size:
        return codes
    least = -(-3 * size // 4)
    keys = []
    for band in sorted({max(n.bit_length() - 1, SMALL.bit_length() - 2) for n in (size, least)}):
        if 1 << band < SMALL:
            keys.append(mixed(codes[:size - least + 1]))
            continue
        # Similar sets below twice 1 << band differ in 4/7 of that number at most; 5/8 are parts.
        parts = (codes >> np.uint64(32)) * np.uint64(5 << band - 3) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
        bits = np.bitwise_xor.reduceat(mixed(codes + np.uint64(band)), starts)
        keys.append(mixed(bits + parts[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)))
    return np.concatenate(keys)


def short_sketch(codes: np.ndarray) -> bytes:
    """Parity sketch with two bits or more for each shingle; its halves can be XORed."""
    length = max(64, 2 << len(codes).bit_length())
    flips = np.bincount((codes & np.uint64(length - 1)).astype(np.int64), minlength=length)
    return np.packbits(flips.astype(np.uint8) & 1, bitorder="little").tobytes()


class _Gathered:
    """Keys of some documents, to be sent on by bucket."""

    def __init__(self, buckets: int):
        self.buckets, self.keys, self.docs, self.sketches, self.count = buckets, [], [], [], 0

    def add(self, doc: int | None, codes: np.ndarray) -> None:
        same = int(mixed(codes).sum(dtype=np.uint64).astype(np.int64))
        self.docs.append((NO_ID if doc is None else doc, len(codes), same))
        self.sketches.append(short_sketch(codes))
        self.keys.append(part_keys(codes if doc is not None else codes[:0]))
        self.count += len(self.keys[-1])

    def rows(self) -> pa.RecordBatch:
        docs = np.array(self.docs, np.int64).reshape(-1, 3)
        owner = np.repeat(np.arange(len(docs)), [len(k) for k in self.keys])
        keys = np.concatenate([np.zeros(0, np.uint64), *self.keys])
        bucket = ((keys >> np.uint64(40)) * np.uint64(self.buckets) >> np.uint64(24)).astype(np.int32)
        slots = (keys & np.uint64((1 << 20) - 1)).astype(np.int64)
        hot = (np.bincount(slots, minlength=1 << 20) >= HOT)[slots]
        leads, followers = self._hot(bucket[hot], keys[hot], docs[owner[hot]])
        bucket, keys, owner = bucket[~hot], keys[~hot], owner[~hot]
        order = np.argsort(bucket.astype(np.uint16) if self.buckets <= 1 << 16 else bucket, kind="stable")
        used = np.union1d(bucket, leads["gid"] >> 40)  # only buckets with keys get a row
        used = used if len(used) else np.zeros(1, np.int64)
        starts, ends = (np.searchsorted(bucket[order], used, side) for side in ("left", "right"))
        columns: dict[str, list] = {c: [] for c in ("docs", "counts", "keys", "hot", "rest", "sizes")}
        for i, b in enumerate(used):
            mine = order[starts[i]:ends[i]]
            here, counts = np.unique(owner[mine], return_counts=True)
            columns["docs"].append(docs[here].tobytes())
            columns["counts"].append(counts.astype(np.int32).tobytes())
            columns["keys"].append(keys[mine].view(np.uint8).reshape(-1, 8)[:, :5].tobytes())
            columns["hot"].append(leads[leads["gid"] >> 40 == b].tobytes())
            columns["rest"].append(followers[i::len(used)].tobytes())
            columns["sizes"].append(docs[i::len(used)].tobytes())
        sketches = [self.sketches[i::len(used)] for i in range(len(used))]
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), *[pa.array(x, pa.binary()) for x in columns.values()],
             pa.array(sketches, pa.list_(pa.binary()))], names=["bucket", *columns, "sketches"])

    @staticmethod
    def _hot(bucket: np.ndarray, keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document of each hot key, and the others with the first as their lead."""
        found = np.zeros(len(keys), MEMBER)
        found["gid"] = bucket.astype(np.int64) << 40 | (keys & LOW).astype(np.int64)
        found["doc"], found["size"], found["same"] = docs.T
        found.sort(order=["gid", "doc"])
        first = np.append(True, found["gid"][1:] != found["gid"][:-1])[:len(found)]
        found["lead"] = found["doc"][first][np.cumsum(first) - 1] if len(found) else 0
        return found[first], found[~first]


def _meet(rows: pa.Table) -> pa.Table:
    """Documents of one bucket with an equal key: their group, smallest document, size and set."""
    def joined(name: str, dtype) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), dtype)

    bucket = rows["bucket"][0].as_py()
    plain, hot, rest = joined("docs", np.int64).reshape(-1, 3), joined("hot", MEMBER), joined("rest", MEMBER)
    low = np.zeros((len(joined("keys", np.uint8)) // 5, 8), np.uint8)
    low[:, :5] = joined("keys", np.uint8).reshape(-1, 5)
    gid = np.concatenate([low.view(np.int64).ravel() | bucket << 40, hot["gid"]])
    place = np.concatenate([np.repeat(np.arange(len(plain)), joined("counts", np.int32)),
                            len(plain) + np.arange(len(hot))])
    docs = np.concatenate([plain, np.stack([hot[c] for c in ("doc", "size", "same")], axis=1)])
    order = np.argsort(gid, kind="stable")
    gid, place = gid[order], place[order]
    starts = np.flatnonzero(np.append(True, gid[1:] != gid[:-1])[:len(gid)])
    counts = np.diff(np.append(starts, len(gid)))
    any_hot = np.logical_or.reduceat(place >= len(plain), starts) if len(starts) else np.zeros(0, bool)
    chosen = (counts > 1) | any_hot
    starts, counts, any_hot = starts[chosen], counts[chosen], any_hot[chosen]
    inside = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    members, begins = docs[place[inside]], np.cumsum(counts) - counts
    if len(begins):
        # Most keys bring the same few documents together again: one group of each kind will do.
        kind = np.add.reduceat(mixed(members[:, 0].view(np.uint64)), begins).view(np.int64)
        kind = np.where(any_hot, gid[starts], kind | np.int64(NO_ID))
        _, once = np.unique(kind, return_index=True)
        kept = np.repeat(np.isin(np.arange(len(kind)), once), counts)
        out = np.zeros(int(kept.sum()), MEMBER)
        out["gid"], out["lead"] = (np.repeat(x, counts)[kept] for x in (kind, np.minimum.reduceat(members[:, 0], begins)))
        out["doc"], out["size"], out["same"] = members[kept].T
        rest = np.concatenate([rest, out])
    sizes = joined("sizes", np.int64).reshape(-1, 3)
    nothing = pa.nulls(len(sizes), pa.int64())
    sketches = pa.array([x for some in rows["sketches"].to_pylist() for x in some], pa.binary())
    return pa.concat_tables([
        pa.table({c: pa.array(rest[c]) for c in MEMBER.names} | {"sketch": pa.nulls(len(rest), pa.binary())}),
        pa.table({"gid": nothing, "doc": pa.array(sizes[:, 0]), "lead": nothing,
                  "size": pa.array(sizes[:, 1]), "same": pa.array(sizes[:, 2]), "sketch": sketches})])


def meetings(docs: DataFrame) -> DataFrame:
    """Groups of documents with equal keys, and a row without a group for every document.

    The latter has the document's size, the hash of its set, and its short sketch.
    """
    buckets = int(min(1 << 23, max(8, docs.count() // BUCKET_DOCS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = _Gathered(buckets)
        for rows in chunks(batches):
            for doc, codes in zip(rows["doc_id"].to_pylist(), shingle_sets(rows["text"])):
                gathered.add(doc, codes)
                if gathered.count >= GATHERED:
                    yield gathered.rows()
                    gathered = _Gathered(buckets)
        if gathered.docs:
            yield gathered.rows()

    packed = docs.mapInArrow(run, "bucket long, docs binary, counts binary, keys binary, hot binary, "
                                  "rest binary, sizes binary, sketches array<binary>")
    return saved(packed.groupBy("bucket").applyInArrow(
        _meet, "gid long, doc long, lead long, size long, same long, sketch binary"), "meetings")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts share three quarters of their shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks([batch], "text_a"):
                both = zip(shingle_sets(rows["text_a"]), shingle_sets(rows["text_b"]))
                linked = []
                for x, y in both:
                    shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                    linked.append(shared > 0 and 100 * shared >= 75 * (len(x) + len(y) - shared))
                yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_texts = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id and text).

    The component is the smallest doc_id that links lead to, the document's own included.
    """
    docs = docs.select("doc_id", "text")
    met = meetings(docs)
    each = met.where("gid is null").select("doc", "size", "same", "sketch")
    named = each.where((F.col("size") > 0) & (F.col("doc") != int(NO_ID)))
    kinds = named.groupBy("size", "same").agg(F.min("doc").alias("first"))
    copies = saved(named.join(kinds, ["size", "same"]).select("doc", "first"), "first-copies")
    groups = saved(
        met.where("gid is not null").select("gid", "doc", "lead", "size", "same")
        .join(copies.where("doc = first").select("doc"), "doc")
        .join(copies.select(F.col("doc").alias("lead"), "first"), "lead")
        .select("gid", "doc", F.col("first").alias("lead"), "size", "same"), "groups")
    texts = saved(docs.join(groups.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi"),
                  "met-texts")
    often = (groups.where("doc <> lead").groupBy("doc", "lead").agg(F.count("*").alias("n"))
             .groupBy("doc").agg(F.max_by("lead", F.struct("n", -F.col("lead"))).alias("b")))
    links = saved(similar_pairs(often.select(F.col("doc").alias("a"), "b"), texts), "links-to-leads")
    near = _apart(groups, each, connected_components(links), _nearest)
    near = (near.select("a", "b", "share").union(near.select("b", "a", "share"))
            .groupBy("a").agg(F.min_by("b", F.struct("share", "b")).alias("b")))
    links = saved(links.union(similar_pairs(near, texts)), "links-to-nearest")
    rest = _apart(groups, each, connected_components(links), _possible).select("a", "b").distinct()
    found = connected_components(links.union(similar_pairs(rest, texts))).withColumnRenamed("node", "first")
    return (each.join(copies, "doc", "left").join(found, "first", "left")
            .select(F.when(F.col("doc") != int(NO_ID), F.col("doc")).alias("doc_id"),
                    F.col("size").alias("n_shingles"),
                    F.when(F.col("doc") != int(NO_ID), F.coalesce("component", "first", "doc")).alias("component_id")))


def _pairs(ends: np.ndarray, part: np.ndarray, split: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that meet within groups, given where each row's group ends.

    Each row is paired with the next one of its group, then with the one after that, and so on.
    Where two parts of a group meet, pairs within a part are left out.
    """
    left, step = np.arange(len(ends)), 1
    while len(left := left[left + step < ends[left]]):
        meet = left[~split[left] | (part[left] != part[left + step])]
        yield meet, meet + step
        step += 1


def _pairs_once(doc: np.ndarray, starts: np.ndarray, part: np.ndarray, split: np.ndarray) -> Iterator:
    """The same for groups that overlap much: every pair of documents once, by a table of all."""
    _, rows, number = np.unique(doc, return_index=True, return_inverse=True)
    met = np.zeros((len(rows), len(rows)), bool)
    for a, b in zip(starts, np.append(starts[1:], len(doc))):
        members, first = number[a:b], part[a:b] == part[a]
        if split[a]:
            met[np.ix_(members[first], members[~first])] = True
        else:
            met[np.ix_(members, members)] = True
    met |= met.T
    for k in range(0, len(rows), 64):
        left, other = np.nonzero(met[k:k + 64])
        above = other > left + k
        yield rows[left[above] + k], rows[other[above]]


class _Sketches:
    """Short sketches of some documents, each held once, and their distances."""

    def __init__(self, docs: np.ndarray, sketches: list[bytes]):
        order = np.argsort(docs)
        self.docs, lengths = docs[order], np.fromiter(map(len, sketches), np.int64, len(sketches))[order]
        self.lengths, self.bits, self.place = lengths, {}, {}
        for length in np.unique(lengths).tolist():
            # Sizes that may be similar have sketches of equal length, or one is twice the other.
            members = np.flatnonzero((lengths == length) | (lengths == 2 * length))
            self.place[length] = np.zeros(len(lengths), np.int64)
            self.place[length][members] = np.arange(len(members))
            self.bits[length] = np.empty((len(members), length // 8), np.uint64)
            for row, k in zip(self.bits[length], order[members].tolist()):
                np.bitwise_xor.reduce(np.frombuffer(sketches[k], np.uint64).reshape(-1, length // 8), axis=0, out=row)

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hamming distances of pairs of documents, whatever their number in bounded memory."""
        a, b = np.searchsorted(self.docs, a), np.searchsorted(self.docs, b)
        common, distances = np.minimum(self.lengths[a], self.lengths[b]), np.zeros(len(a), np.int64)
        for length in np.unique(common).tolist():
            pairs, at_once = np.flatnonzero(common == length), max(1, COMPARED_BYTES // length)
            for start in range(0, len(pairs), at_once):
                some = pairs[start:start + at_once]
                x, y = (self.bits[length][self.place[length][k[some]]] for k in (a, b))
                distances[some] = np.bitwise_count(np.bitwise_xor(x, y, out=x)).sum(axis=1, dtype=np.int64)
        return distances


def _possible(rows: pa.Table, sketches: pa.Table) -> pa.Table:
    """Pairs of the same group in different components that sizes and short sketches allow.

    With each pair goes the distance of the sketches, as a share of both sizes together.
    """
    rows = rows.sort_by([(c, "ascending") for c in ("home", "gid", "i", "j")])
    home, gid, i, j, doc, size, component, part = (
        rows[c].to_numpy() for c in ("home", "gid", "i", "j", "doc", "size", "component", "part"))
    new_home = np.append(True, home[1:] != home[:-1])
    new_group = new_home | np.append(True, (gid[1:] != gid[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1]))
    homes, groups = (np.append(np.flatnonzero(x), len(doc)) for x in (new_home, new_group))
    split, short = i != j, _Sketches(sketches["doc"].to_numpy(), sketches["sketch"].to_pylist())
    pairs, shares = [np.zeros((2, 0), np.int64)], [np.zeros(0)]

    def judge(first: int, candidates: Iterator) -> None:
        for a, b in candidates:
            a, b = a + first, b + first
            low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
            fits = (component[a] != component[b]) & (4 * low >= 3 * high)
            a, b = a[fits], b[fits]
            both, distance = size[a] + size[b], short.distances(doc[a], doc[b])
            near = 7 * distance <= both
            pairs.append(np.stack([doc[a[near]], doc[b[near]]]))
            shares.append(distance[near] / both[near])

    for a, b in zip(homes[:-1], homes[1:]):
        inside = groups[np.searchsorted(groups, a):np.searchsorted(groups, b) + 1] - a
        if b - a >= OVERLAP_ROWS and len(np.unique(doc[a:b])) <= OVERLAP_DOCS:
            judge(a, _pairs_once(doc[a:b], inside[:-1], part[a:b], split[a:b]))
        else:
            judge(a, _pairs(np.repeat(inside[1:], np.diff(inside)), part[a:b], split[a:b]))
    (a, b), once = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1, return_index=True)
    return pa.table({"a": a, "b": b, "share": np.concatenate(shares)[once]})


def _nearest(rows: pa.Table, sketches: pa.Table) -> pa.Table:
    """Of the possible pairs, the nearest one of each document."""
    pairs = _possible(rows, sketches)
    a, b, share = (pairs[c].to_numpy() for c in pairs.column_names)
    order = np.lexsort((np.append(b, a), np.append(share, share)))
    _, first = np.unique(np.append(a, b)[order], return_index=True)
    return pairs.take(pa.array(np.unique(order[first] % max(len(a), 1))))


def _apart(groups: DataFrame, each: DataFrame, components: DataFrame, choose) -> DataFrame:
    """Pairs that ``choose`` takes from the documents that meet and are in different components."""
    placed = (groups.select("gid", "doc", "size", "same")
              .join(components.withColumnRenamed("node", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    open_groups = (placed.groupBy("gid").agg(F.min_by("component", "doc").alias("home"),
                                             F.min("component").alias("x"), F.max("component").alias("y"))
                   .where("x <> y").select("gid", "home"))
    # Groups whose smallest documents are in one component go to the same task, for they often
    # hold the same pairs.
    sets = (placed.join(open_groups, "gid").groupBy("home", "gid", "component", "size", "same")
            .agg(F.min("doc").alias("doc")))
    # A home with very many rows is split by group. Its tasks may then find the same pair.
    homes = sets.groupBy("home").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("splits"))
    rows = saved(sets.join(homes, "home"), "open-groups")
    tasks = F.lit(max(1, rows.count() // GROUP_ROWS))
    dealt = saved(meeting_in_parts(rows, "gid", "doc").withColumn("task", F.pmod(F.xxhash64(
        "home", "i", "j", F.pmod(F.xxhash64("gid"), "splits")), tasks)).drop("splits"), "dealt-groups")
    sketches = (dealt.select(F.col("task").alias("task"), F.col("doc").alias("doc")).distinct()
                .join(each.groupBy("doc").agg(F.first("sketch").alias("sketch")), "doc"))
    return saved(dealt.groupBy("task").cogroup(sketches.groupBy("task")).applyInArrow(
        choose, "a long, b long, share double"), "possible-pairs")


def near_duplicate_job(spark: SparkSession, base: str) -> DataFrame:
    """Size and component of every document under a shingle similarity of 0.75."""
    return similar_documents(table(spark, base, "documents", "doc_id", "text"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each component; columns are kept.

    The first document is the one with the smallest doc_id; of rows that repeat it, one stays.
    Rows without a doc_id all stay.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    named = rows.where("doc.doc_id is not null")
    found = similar_documents(named.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    first = (found.select(F.col("doc_id").alias("row"), "component_id")
             .join(named.select("row", F.col("doc.doc_id").alias("id")), "row")
             .groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first")).select("first.row"))
    return named.join(first, "row", "left_semi").union(rows.where("doc.doc_id is null")).select("doc.*")
