"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Equal shingle sets form one class.  A tile holds the classes of one size band that share a shingle out of
the rare end of their sets; sets similar enough always share one there.  Bitmap signatures, as many bits as
the set has members, bound each pair's overlap from above, and pairs that pass are intersected exactly.

Only connected groups are wanted, so a tile's classes are first compared with its smallest and its largest
one, then each with the one most like it by their bitmaps.  Pairs within a group found that way need no further
look.  All others are compared block by block, and only pairs that pass the size and bitmap tests are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.texts import mix, shingle_sets, slices
from memberflow.operators.groups import connected
from memberflow.session import kept

COUNTERS, SECTION = 1 << 18, 1 << 12
SLICE_BYTES = 1 << 18  # text that a task turns into shingles at a time
PERCENT = 75
BLOCK = 512  # classes of a tile that are compared with as many others at a time
BRIEF_BITS = 1 << 12  # a signature in a tile has no more bits than this
PAIR_BYTES = 1 << 23  # signatures that are compared at once


def shingle_classes(docs: DataFrame, key: str, text: str, size: int, contents: bool) -> DataFrame:
    """Per document: doc, node (a hash of its shingle set, null if empty), n and, if asked for, bits, brief and members."""
    fields = [pa.field("node", pa.int64()), pa.field("n", pa.int64()), *[pa.field(c, pa.binary()) for c in ("bits", "brief", "members")]]
    fields = fields if contents else fields[:2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in slices(batch.column(1), limit=SLICE_BYTES):
                sets = list(shingle_sets(words, size))
                nodes = [int(mix(s.sum(keepdims=True) + np.uint64(len(s)))[0].astype(np.int64)) if len(s) else None for s in sets]
                columns = [nodes, [len(s) for s in sets]]
                if contents:
                    columns += [[signature(s) for s in sets], [signature(s, 2, BRIEF_BITS) for s in sets], [packed(s) for s in sets]]
                arrays = [pa.array(c, f.type) for c, f in zip(columns, fields)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *arrays], ["doc", *[f.name for f in fields]])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"doc {kind}, node bigint, n bigint" + (", bits binary, brief binary, members binary" if contents else "")
    return docs.select(F.col(key).alias("doc"), text).mapInArrow(run, schema)


def packed(members: np.ndarray) -> bytes:
    """Sorted 64-bit hashes in about 7.2 bytes each: seven stay as they are, the highest ones rise and so fit in a bitmap."""
    bitmap = np.zeros(len(members) + 256, bool)
    bitmap[(members >> np.uint64(56)).astype(np.int64) + np.arange(len(members))] = True
    return members.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes() + np.packbits(bitmap).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` hashes that :func:`packed` was given."""
    data = np.frombuffer(data, np.uint8)
    out = np.empty((n, 8), np.uint8)
    out[:, :7] = data[:7 * n].reshape(n, 7)
    out[:, 7] = np.flatnonzero(np.unpackbits(data[7 * n:])) - np.arange(n)
    return out.view("<u8").ravel()


def signature(members: np.ndarray, bits: int = 1, most: int = 1 << 62) -> bytes:
    """Parities of the members' hashes in ``bits`` bits for each, rounded up to a power of two from 64 to ``most``."""
    width = min(most, max(64, 1 << int(bits * len(members) - 1).bit_length())) if len(members) else 64
    return np.packbits((np.bincount((members % np.uint64(width)).astype(np.int64), minlength=width) & 1).astype(np.uint8)).tobytes()


def most_overlap(one: bytes, other: bytes, n_one: int, n_other: int) -> int:
    """An upper bound of the overlap: every differing bit stands for a member that only one set has."""
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    width = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in (a, b))
    return (n_one + n_other - int(np.bitwise_count(a ^ b).sum())) // 2


def overlap(one: bytes, other: bytes, n_one: int, n_other: int) -> int:
    """The size of the intersection of two packed sets."""
    both = np.concatenate([unpacked(one, n_one), unpacked(other, n_other)])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def differing_bits(signatures: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits rows ``a`` and ``b`` of ``signatures`` differ, the wider one folded onto the narrower."""
    signatures = signatures.cast(pa.large_binary())
    ends = np.frombuffer(signatures.buffers()[1], np.int64)[signatures.offset:signatures.offset + len(signatures) + 1]
    data, widths = np.frombuffer(signatures.buffers()[2], np.uint8), np.diff(ends)
    narrow = np.minimum(widths[a], widths[b])
    out = np.zeros(len(a), np.int64)
    for width in np.unique(narrow).tolist():
        folded = np.zeros((len(widths), width // 8), np.uint64)
        for wide in np.unique(widths[widths >= width]).tolist():
            rows = np.flatnonzero(widths == wide)
            words = data[ends[rows][:, None] + np.arange(wide)].view(np.uint64)
            folded[rows] = np.bitwise_xor.reduce(words.reshape(len(rows), -1, width // 8), axis=1)
        pairs, step = np.flatnonzero(narrow == width), PAIR_BYTES // width
        for at in range(0, len(pairs), step):
            some = pairs[at:at + step]
            out[some] = np.bitwise_count(folded[a[some]] ^ folded[b[some]]).sum(1)
    return out


def pairs_in_tiles(rows: DataFrame, percent: int, block: int = BLOCK, best: bool = False) -> DataFrame:
    """Pairs (a, b) of classes of one tile but of different groups that sizes and signatures allow to be similar.

    ``rows`` has shingle, tile (how many classes the shingle has), node, n, root and brief.  A tile is dealt into
    blocks; every two blocks, and every block by itself, are compared in one piece, so no task holds a whole tile.
    Pairs found in several tiles come several times.  With ``best``, every class of a piece brings only its most
    promising pair: enough to join most groups first, not to find all.
    """
    blocks = F.ceil(F.col("tile") / block)
    dealt = (rows.withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") > F.col("other")).alias("second"), "node", "n", "root", "brief"))
    sides = ["shingle", "low", "high", "second"]

    def compare(part: pa.Table) -> Iterator[pa.RecordBatch]:
        shingle, low, high, second, node, n, root = (part[c].to_numpy() for c in part.column_names[:7])
        heads = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
        sizes = np.diff(np.append(heads, len(node)))
        ends = np.repeat(heads + sizes, sizes)
        # A row of a block meets the rows after it; one of two blocks meets those of the second.
        begins = np.where(low == high, np.arange(len(node)) + 1, ends - np.repeat(np.add.reduceat(second.astype(np.int64), heads), sizes))
        meets = np.where(second, 0, ends - begins)
        total = np.cumsum(meets)
        row = 0
        while row < len(node):
            to = max(row + 1, int(np.searchsorted(total, total[row] - meets[row] + PAIR_BYTES // 32, "right")))
            count = meets[row:to]
            a = np.repeat(np.arange(row, to), count)
            b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + begins[a]
            able = (root[a] != root[b]) & (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b]))
            a, b, row = a[able], b[able], to
            if len(a):
                both = n[a].astype(np.int64) + n[b]
                most = (both - differing_bits(part["brief"].chunk(0), a, b)) // 2
                near = np.flatnonzero(100 * most >= percent * (both - most))
                if best:
                    end, likeness = np.concatenate([a[near], b[near]]), np.tile(most[near] / both[near], 2)
                    order = np.lexsort((likeness, end))
                    near = np.unique(np.tile(near, 2)[order[np.append(np.diff(end[order]) > 0, True)]]) if len(near) else near
                a, b = node[a[near]], node[b[near]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            part = pa.Table.from_batches([batch])
            part = (pa.concat_tables([rest, part]) if rest else part).combine_chunks()
            last = [part[c].to_numpy() for c in sides[:3]]
            same = np.logical_and.reduce([c == c[-1] for c in last])
            whole = len(same) - int(same.sum())  # the last piece may go on in the next batch
            if whole:
                yield from compare(part.slice(0, whole).combine_chunks())
            rest = part.slice(whole)
        if rest:
            yield from compare(rest.combine_chunks())

    return dealt.repartition("shingle", "low", "high").sortWithinPartitions(*sides).mapInArrow(run, "a bigint, b bigint")


def _similar(pairs: DataFrame, classes: DataFrame, column: str, shared: Callable[[bytes, bytes, int, int], int], percent: int) -> DataFrame:
    """Those pairs whose overlap, as ``shared`` sees it in ``column``, reaches ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = np.asarray(batch.column(2)), np.asarray(batch.column(3))
            ends = zip(batch.column(4), batch.column(5), n_a.tolist(), n_b.tolist())
            common = np.array([shared(a.as_buffer(), b.as_buffer(), *sizes) for a, b, *sizes in ends], np.int64)
            yield batch.select([0, 1]).filter(pa.array(100 * common >= percent * (n_a + n_b - common)))

    side = lambda end: classes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col(column).alias(f"of_{end}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "of_a", "of_b")
            .mapInArrow(run, "a bigint, b bigint"))


def _rareness(classes: DataFrame) -> np.ndarray:
    """How often shingles occur, in a fixed number of counters that shingles share by their hash.

    The counts only order the shingles; any order gives the same links, a good one gives small tiles.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for n, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                np.add.at(counts, (unpacked(members.as_buffer(), n) >> np.uint64(46)).astype(np.int64), 1)
        used = [i for i in range(0, COUNTERS, SECTION) if counts[i:i + SECTION].any()]
        lot = int(counts.sum()) % 256
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([lot] * len(used), pa.int64()),
                                          pa.array([counts[i:i + SECTION].tobytes() for i in used], pa.binary())], ["section", "lot", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in rows["counts"])
        return rows.slice(0, 1).select(["section", "lot"]).append_column("counts", pa.array([total.tobytes()], pa.binary()))

    schema = "section bigint, lot bigint, counts binary"
    parts = classes.select("n", "members").mapInArrow(count, schema).groupBy("section", "lot").applyInArrow(add, schema)
    out = np.zeros(COUNTERS, np.int64)
    for row in parts.groupBy("section").applyInArrow(add, schema).collect():  # COUNTERS numbers at most
        out[row.section:row.section + SECTION] = np.frombuffer(row.counts, np.int64)
    return out


def _tile_rows(classes: DataFrame, percent: int) -> DataFrame:
    """One row per class and shingle of its rare end: shingle, node, n."""
    counts = classes.sparkSession.sparkContext.broadcast(_rareness(classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, n, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                members = unpacked(members.as_buffer(), n)
                rare = n - -(-percent * n // 100) + 1
                order = np.lexsort((members, counts.value[(members >> np.uint64(46)).astype(np.int64)]))[:rare]
                yield pa.RecordBatch.from_arrays([pa.array(members[order].view(np.int64)), pa.array(np.full(rare, node)),
                                                  pa.array(np.full(rare, n, np.int32))], ["shingle", "node", "n"])

    return classes.select("node", "n", "members").mapInArrow(run, "shingle bigint, node bigint, n int")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: the key, n_shingles and component_id, the smallest key reachable by similar pairs.

    Two texts are similar if their sets of ``size``-word shingles have ``percent`` of their union in common.  Null and blank
    texts have no shingles and are groups of their own, as are keys that occur once; repeated rows are similar
    to each other.  A null key is never the smallest unless its group has no other.
    """
    found = shingle_classes(docs, key, text, size, True).where("n > 0")
    classes = kept(found.groupBy("node").agg(F.min("doc").alias("doc"), F.first("n").alias("n"),
                                             *[F.first(c).alias(c) for c in ("bits", "brief", "members")]), "classes")
    rows = _tile_rows(classes, percent).repartition("shingle")
    # Shingles of several classes.  Reading all columns, as the join does, lets both share one shuffle.
    shared = rows.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.sum("n").alias("n")).where("low <> high and n > 0")
    rows = kept(rows.join(shared.select("shingle"), "shingle")
                .withColumn("band", F.floor(F.log(100 / percent, F.col("n"))).cast("int")), "tiles")

    def links(pairs: DataFrame) -> DataFrame:
        likely = kept(_similar(kept(pairs, "pairs"), classes, "bits", most_overlap, percent), "likely")
        return kept(_similar(likely, classes, "members", overlap, percent), "similar")

    ends = rows.groupBy("shingle", "band").agg(F.min(F.struct("n", "node")).alias("low"), F.max(F.struct("n", "node")).alias("high"))
    spokes = rows.join(ends.where("low <> high"), ["shingle", "band"]).select(
        F.col("node").alias("a"), F.explode(F.array("low.node", "high.node")).alias("b")).where("a <> b")
    near = links(spokes.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    def unsettled(near: DataFrame) -> DataFrame:
        """Rows of the tiles whose classes are not all in one group yet, with their group's ``root``."""
        placed = rows.join(connected(near), "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed = placed.groupBy("shingle").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.count(F.lit(1)).alias("tile"))
        return kept(placed.join(mixed.where("r <> s").select("shingle", "tile"), "shingle"), "open")

    def possible(near: DataFrame, best: bool) -> DataFrame:
        return links(pairs_in_tiles(unsettled(near).join(classes.select("node", "brief"), "node"), percent, best=best).distinct())

    near = kept(near.unionByName(possible(near, True)), "near")
    groups = connected(near.unionByName(possible(near, False)))

    roots = classes.select("node", "doc").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = roots.groupBy("root").agg(F.min("doc").alias("component_id"))
    names = kept(roots.join(names, "root").select("node", "component_id"), "groups")
    # Rows without words have no class; a copy group may hold most rows, so the small side is not shuffled to it if it fits.
    return shingle_classes(docs, key, text, size, False).join(names, "node", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
