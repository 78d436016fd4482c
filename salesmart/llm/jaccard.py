"""Exact n-gram Jaccard join that groups near-duplicate documents.

Index: the space of shingle hashes is cut into more parts than two linked sets
can differ in, so linked sets agree on a whole part. Each set is listed under
every part of its own content; a list only ever holds sets that share all of a
part's shingles, which passages common to many documents do not bring about.
The least set of a list leads it, and linked sets always share a leader.

Outlines: a few bits per set rule out nearly all pairs that are not linked.
Only sets that these bits leave a partner in some group are compared whole.

Set relations: inside a leader's group one pivot set is compared with all
others. What the pivot's answer says about the sets close to it is derived from
their distances to the pivot, so most comparisons are skipped, as are groups
whose sets are connected already. Pairs left over are judged by their outlines
before they are verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.llm.bytehash import mix, segment_hashes, text_slices, words
from salesmart.llm.components import connected_components
from salesmart.session import new_work_dir

#: Sets of one leader compared in one task; larger groups are cut into pairs of blocks.
GROUP = 4096
#: Parts from which on linked sets share some that hold elements.
MANY = 40
#: Sets in a group up to which its pairs are judged one by one.
FEW = 12
#: Parts on which linked sets agree at least, where the set is so small; and how many of these are listed on average.
SPARE, LISTED = 5, 32

_ODD = mix(np.arange(64, dtype=np.uint64) + np.uint64(1 << 40)) | np.uint64(1)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's n-word shingles.

    A text of fewer words is one shingle; null and blank texts have none.
    """
    for _, data, bounds in text_slices(column):
        starts, ends, counts = words(data, bounds)
        hashes = segment_hashes(data, starts, ends)
        width = max(len(hashes) - n + 1, 0)
        joined = np.zeros(width, np.uint64)
        for k in range(n):
            joined += hashes[k:k + width] * _ODD[k % 64]
        joined = mix(joined)
        last = np.cumsum(counts).tolist()
        for end, count in zip(last, counts.tolist()):
            if count >= n:
                yield np.unique(joined[end - count:end - n + 1])
            elif count:
                yield mix((hashes[end - count:end] * _ODD[:count]).sum(keepdims=True) + np.uint64(count))
            else:
                yield joined[:0]


def schemes(size: int, percent: int) -> list[tuple[int, int]]:
    """For every range of larger-set sizes that a set can be linked in: its end, and the most elements two sets differ in."""
    out = []
    low, high = 0, 4
    while low < size * 100 // percent + 1:
        if size <= high and size * 100 >= percent * (low + 1):
            out.append((high, 2 * high * (100 - percent) // (100 + percent)))
        low, high = high, high * 3 // 2
    return out


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's content part by part; sets linked at ``percent`` have one in common.

    Empty parts say little: a large share of all sets has them in common. They are
    listed only for small sets that might agree on nothing else. With ``MANY``
    parts or more, elements fall into them so evenly that this has a chance under
    exp(-24).
    Large sets agree on many parts. Of those only some are listed, chosen by
    the hash itself, so both sets choose alike; the chance that two linked sets
    have none of them in common is under exp(-24).
    """
    out = []
    scrambled = mix(elements)
    for end, most in schemes(len(elements), percent):
        agreed = max(SPARE, most // 2) if most else 1
        parts = most + agreed
        part = ((elements >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        found = mix(mix(np.add.reduceat(scrambled, first)) + np.uint64(end << 20) + part[first].astype(np.uint64))
        if parts < MANY and len(first) <= most:
            # So few parts hold elements that linked sets may agree on empty ones only.
            empty = np.setdiff1d(np.arange(parts), part[first]).astype(np.uint64)
            found = np.concatenate((found, mix(mix(empty) ^ np.uint64(end))))
        if agreed > LISTED:
            found = found[found < np.uint64((1 << 64) // agreed * LISTED)]
        out.append(found)
    return np.concatenate(out)


def set_name(elements: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(mix(mix(elements).sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def _index(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, sets, lists, bits = [], [], [], []
            for known, elements in zip(batch.column(0).is_valid(), shingle_sets(batch.column(1), n)):
                sizes.append(len(elements))
                if not len(elements) or not known.as_py():
                    sets.append(None)
                    lists.append(None)
                    bits.append(None)
                    continue
                name = set_name(elements)
                sets.append(name)
                # Copies within a task are listed once.
                lists.append(None if name in seen else signatures(elements, percent).view(np.int64))
                bits.append(None if name in seen else parity_bits(elements, percent))
                seen.add(name)
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(lists, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "lists", "bits"],
            )

    return run


def _elements(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), n))
            yield pa.record_batch(
                [pa.array([set_name(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["set_id", "elements"],
            )

    return run


def parity_bits(elements: np.ndarray, percent: int) -> bytes:
    """One bit per bucket of hashes: whether an odd number of elements falls into it.

    Two sets differ in at least as many elements as their bits differ in. The
    number of bits is a power of two, about eight for each element that linked
    sets of this size may differ in; the halves' difference gives the bits for
    half as many buckets.
    """
    most = 2 * len(elements) * (100 - percent) // (100 + percent)
    buckets = max(64, 1 << (8 * most).bit_length())
    counts = np.bincount((elements & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def allowed_partners(sizes: np.ndarray, outlines: list[bytes], percent: int) -> Callable[[int], np.ndarray]:
    """A function that gives, for one of the sets, all whose sizes and parity bits allow a link with it, itself included."""
    bits = [np.frombuffer(b, np.uint64) for b in outlines]
    widths = np.array([len(b) for b in bits])
    order = np.argsort(sizes, kind="stable")
    # By number of bits: the sets in order of size, and their bits, also folded to half as many.
    classes = {int(w): order[widths[order] == w] for w in np.unique(widths)}
    full = {w: np.stack([bits[k] for k in rows.tolist()]) for w, rows in classes.items()}
    half = {w: b[:, :w // 2] ^ b[:, w // 2:] for w, b in full.items() if w > 1}

    def partners(one: int) -> np.ndarray:
        own, size = bits[one], sizes[one]
        w = len(own)
        found = []
        for width, theirs, mine in ((w, full, own), (2 * w, half, own), (w // 2, full, own[:w // 2] ^ own[w - w // 2:])):
            if width not in classes:
                continue
            rows = classes[width]
            first, last = np.searchsorted(sizes[rows], (-(-size * percent // 100), size * 100 // percent + 1))
            rows = rows[first:last]
            differ = np.bitwise_count(theirs[width][first:last] ^ mine).sum(axis=1, dtype=np.int64)
            common = np.minimum((sizes[rows] + size - differ) // 2, np.minimum(sizes[rows], size))
            found.append(rows[100 * common >= percent * (sizes[rows] + size - common)])
        return np.concatenate(found)

    return partners


def may_link(size: int, bits: bytes, other_size: int, other_bits: bytes, percent: int) -> bool:
    """Whether the sizes and parity bits of two sets allow a link."""
    if 100 * min(size, other_size) < percent * max(size, other_size):
        return False
    if len(bits) < len(other_bits):
        bits, other_bits = other_bits, bits
    mine, theirs, width = int.from_bytes(bits, "little"), int.from_bytes(other_bits, "little"), 8 * len(other_bits)
    if len(bits) > len(other_bits):
        mine = mine >> width ^ mine & (1 << width) - 1
    common = min((size + other_size - (mine ^ theirs).bit_count()) // 2, size, other_size)
    return 100 * common >= percent * (size + other_size - common)


def hopeful_sets(sizes: np.ndarray, outlines: list[bytes], percent: int) -> np.ndarray:
    """Which sets of a group have an allowed partner in it."""
    hopeful = np.zeros(len(sizes), bool)
    if len(sizes) <= FEW:
        known = list(zip(sizes.tolist(), outlines))
        for (a, one), (b, other) in combinations(enumerate(known), 2):
            if not (hopeful[a] and hopeful[b]) and may_link(*one, *other, percent):
                hopeful[[a, b]] = True
        return hopeful
    partners = allowed_partners(sizes, outlines, percent)
    for one in range(len(sizes)):
        if not hopeful[one]:
            found = partners(one)
            if len(found) > 1:
                hopeful[found] = True
    return hopeful


def _hopeful(percent: int):
    """Sets with an allowed partner in one of their groups; the rows of a group (leader, i, j) follow each other."""

    def judged(table: pa.Table, bounds: list[int]) -> pa.RecordBatch:
        sizes, outlines = table.column("size").to_numpy(), table.column("bits").to_pylist()
        hopeful = [hopeful_sets(sizes[a:b], outlines[a:b], percent) for a, b in zip(bounds, bounds[1:])]
        names = table.column("set_id").to_numpy()[:bounds[-1]]
        return pa.record_batch([pa.array(np.unique(names[np.concatenate(hopeful)]))], names=["set_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table.column(c).to_numpy() for c in ("leader", "i", "j")])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            # The last group may go on in the next batch.
            if len(starts) > 1:
                yield judged(table, starts)
            rest = table.slice(starts[-1])
        if rest is not None and len(rest):
            yield judged(rest, [0, len(rest)])

    return run


def _possible(percent: int):
    """Pairs of a group's sets in different components whose sizes and bits allow a link."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        names, roots = table.column("set_id").to_numpy(), table.column("root").to_numpy()
        partners = allowed_partners(table.column("size").to_numpy(), table.column("bits").to_pylist(), percent)
        a, b = [names[:0]], [names[:0]]
        for one in range(len(table)):
            found = partners(one)
            found = found[(roots[found] != roots[one]) & (names[found] > names[one])]
            a.append(np.full(len(found), names[one]))
            b.append(names[found])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def link_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, among the given sets."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    mark = np.zeros(int(codes.max()) + 1, bool)
    root = np.full(len(sets), -1)

    def overlaps(one: int, others: np.ndarray) -> np.ndarray:
        mark[parts[one]] = True
        chosen = [parts[k] for k in others.tolist()]
        common = np.add.reduceat(mark[np.concatenate(chosen)], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        mark[parts[one]] = False
        return common

    for pivot in range(len(sets)):
        if root[pivot] >= 0:
            continue
        root[pivot] = pivot
        rest = np.flatnonzero(root < 0)
        if not len(rest):
            break
        common = overlaps(pivot, rest)
        union = sizes[pivot] + sizes[rest] - common
        away = np.full(len(sets), 0.0)
        away[rest] = 1 - common / union
        linked = rest[100 * common >= percent * union]
        root[linked] = pivot
        rest = np.flatnonzero(root < 0)
        todo = linked[np.argsort(away[linked])].tolist()
        while todo and len(rest):
            one = todo.pop()
            # Jaccard distance obeys the triangle inequality: a set further from the pivot cannot be linked to this one.
            near = rest[
                (away[rest] <= away[one] + 1 - percent / 100 + 1e-9)
                & (100 * np.minimum(sizes[rest], sizes[one]) >= percent * np.maximum(sizes[rest], sizes[one]))
            ]
            if len(near):
                common = overlaps(one, near)
                found = near[100 * common >= percent * (sizes[one] + sizes[near] - common)]
                if len(found):
                    root[found] = pivot
                    todo += found.tolist()
                    rest = np.flatnonzero(root < 0)
    return root


def _link(percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("set_id")
        names = table.column("set_id").to_numpy()
        sets = [np.frombuffer(e.as_py(), np.uint64) for e in table.column("elements")]
        root = link_group(sets, percent)
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": names[joined], "b": names[root[joined]]})

    return run


def _in_blocks(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of ``groups`` (leader, set_id and more) with those of ``sets``, keyed so that a task gets a bounded part.

    Every pair of sets of one leader meets under some key (leader, i, j).
    """
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    paired = groups.join(blocks, "leader").select(
        *groups.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    keyed = paired.select(*groups.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return keyed.join(sets, "set_id")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, component_id, is_copy.

    ``docs`` needs doc_id and text. Words are runs of anything but ASCII white
    space, A to Z in lower case. Two documents are linked when the Jaccard
    similarity of their sets of ``n``-word shingles is at least ``percent``;
    component_id is the smallest doc_id reachable by links. Null, empty and
    blank texts are linked with nothing, and neither are rows without a doc_id.
    text_hash is the text's ``xxhash64``, which tells documents of the same doc_id
    apart; is_copy is false for one doc_id and text_hash of each component.
    Repeated rows are kept; an empty table gives no rows.
    """
    spark = docs.sparkSession
    typed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = new_work_dir(spark, "shingle-index")
    columns = "doc_id long, text_hash long, n_shingles long, set_id long, lists array<long>, bits binary"
    typed.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_index(n, percent), columns).write.parquet(path)
    index = spark.read.parquet(path)

    listed = index.select("set_id", F.explode("lists").alias("list"))
    led = listed.withColumn("leader", F.min("set_id").over(W.partitionBy("list"))).where("set_id <> leader")
    followers = led.groupBy("set_id", "leader").agg(F.count("*").alias("n")).checkpoint()
    involved = followers.select("set_id").union(followers.select("leader")).distinct()
    outlines = index.where("lists is not null").join(involved, "set_id", "left_semi").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.max("bits").alias("bits")
    ).checkpoint()
    everyone = _with_leaders(followers)
    meetings = _in_blocks(everyone, outlines.select("set_id", "size", "bits"))
    meetings = meetings.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
    hopeful = meetings.mapInArrow(_hopeful(percent), "set_id long").distinct().checkpoint()
    outlines = outlines.join(hopeful, "set_id", "left_semi")

    texts = typed.join(outlines.select("doc_id"), "doc_id", "left_semi").select("text")
    elements_path = new_work_dir(spark, "shingle-sets")
    texts.mapInArrow(_elements(n), "set_id long, elements binary").write.parquet(elements_path)
    elements = spark.read.parquet(elements_path)

    # First the leader that each set has most in common with, on whole sets: it connects nearly all copies.
    best = followers.join(hopeful, "set_id", "left_semi").groupBy("set_id").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
    first_groups = _in_blocks(_with_leaders(best), elements)
    first_links = first_groups.groupBy("leader", "i", "j").applyInArrow(_link(percent), "a long, b long").checkpoint()
    roots = connected_components(first_links)
    # Then all leaders whose sets are not connected yet, on sizes and bits; what these allow is verified.
    named_roots = roots.withColumnRenamed("node", "set_id")
    known = everyone.join(hopeful, "set_id", "left_semi").join(named_roots, "set_id", "left")
    known = known.withColumn("root", F.coalesce("root", "set_id"))
    open_leaders = known.groupBy("leader").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    open_groups = known.join(open_leaders.select("leader"), "leader", "left_semi").select("leader", "set_id", "root")
    open_meetings = _in_blocks(open_groups, outlines.select("set_id", "size", "bits")).groupBy("leader", "i", "j")
    possible = open_meetings.applyInArrow(_possible(percent), "a long, b long").distinct()
    content = [elements.select(F.col("set_id").alias(c), F.col("elements").alias(f"of_{c}")) for c in ("a", "b")]
    pairs = possible.join(content[0], "a").join(content[1], "b").select("a", "b", "of_a", "of_b")
    more_links = pairs.mapInArrow(_verify(percent), "a long, b long")
    roots = connected_components(first_links.union(more_links))

    named = index.select("doc_id", "text_hash", "n_shingles", "set_id").join(roots, index["set_id"] == roots["node"], "left")
    named = named.select("doc_id", "text_hash", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    least = named.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("least"))
    return named.join(least, "root", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("least") != F.struct("doc_id", "text_hash"), F.lit(False)).alias("is_copy"),
    )


def _with_leaders(groups: DataFrame) -> DataFrame:
    leaders = groups.select("leader").distinct()
    return groups.select("leader", "set_id").union(leaders.select("leader", F.col("leader").alias("set_id")))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: 85 % of their four-word shingles in common."""
    groups = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), n=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")
