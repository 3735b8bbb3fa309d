"""Mixing sources to target weights with a low-discrepancy schedule.

Slot i of the mix lies at the golden-ratio point frac(i * phi); the source whose part of the cumulative
weights holds that point gets the slot.  The r-th slot of a source takes the r-th block of that source's
shuffled documents, all blocks having the same number of words.  A source that runs out starts again.
Blocks that got no slot, mostly those of very small sources, follow after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.session import kept

WORD = r"[^\x20\x09-\x0D]+"
RANGE = 1 << 31
GOLDEN = 1327217885  # RANGE divided by the golden ratio, odd: the points repeat only after RANGE slots
CELLS = 4096
CHUNK_ROWS = 16384


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """One row per source: source_size, documents and target, the words that the mix shall take from it.

    Sources get the weights in turn, by code point with null last.  They share ``total_share`` of all words; a
    target stops at ``most`` times its source's size and the excess goes to the others by weight.  A source
    is full exactly if it still is once all sources that fill up at a lower level are, so one pass over the
    sources in that order settles all targets.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    sources = sources.withColumn("turn", turn).withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sources = sources.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    lowest = F.struct((F.col("limit") / F.col("weight")).alias("at"), "turn", "level")
    first_level = F.min(F.when(~F.col("full"), lowest)).over(everything)["level"]
    return sources.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(first_level * F.col("weight"))).select(
        "source", "turn", "source_size", "documents", "target")


def running_begin(df: DataFrame, group: str, chunk: str, order: list[Column | str], value: Column) -> DataFrame:
    """Adds ``begin``: the sum of ``value`` over all earlier rows of the group, in the order of chunk, then ``order``.

    Rows are ordered within their chunk only, and one row per chunk carries the sums on, so a group that
    holds most rows is spread over as many tasks as it has chunks.
    """
    df = df.withColumn("_v", value)
    whole = df.groupBy(group, chunk).agg(F.sum("_v").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(group).orderBy(chunk)) - F.col("_sum")
    inside = F.sum("_v").over(Window.partitionBy(group, chunk).orderBy(*order)) - F.col("_v")
    return (df.withColumn("_inside", inside).join(whole.withColumn("_before", before).drop("_sum"), [group, chunk])
            .withColumn("begin", F.col("_before") + F.col("_inside")).drop("_v", "_inside", "_before"))


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0,
                block_words: int = 256, seed: int = 11, key: str = "doc_id", text: str = "text",
                source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The measured documents and the schedule that mixes them.

    Documents: doc (the key), row, copy, source, size (words), source_size, target.  Schedule: slot, row, copy, epoch,
    from_word, words: what each slot takes of a document, in the order of the mix; some numbers are unused.  Every
    source's words add up to its target, rounded down; no document is taken more than ``most`` times.  Null and empty texts have size 0 and are never taken; a null source is a source;
    repeated rows are documents of their own, told apart by ``copy``.
    """
    size = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
    sizes = kept(docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), size.alias("size"),
                             F.xxhash64(F.lit(seed), key, F.crc32(F.coalesce(text, F.lit("")))).alias("row"),
                             F.monotonically_increasing_id().alias("copy")), "sizes")
    targets = kept(source_targets(sizes, list(weights), total_share, most), "targets")
    measured = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc", "row", "copy", sizes["source"], "size", "source_size", "target", "turn", "documents")

    # Documents in shuffled order; an epoch takes each once more, and the last stops at the target.
    lot = F.pmod("row", F.lit(RANGE))
    chunk = F.floor(lot * F.ceil(F.col("documents") / CHUNK_ROWS) / RANGE)
    words = measured.where("size > 0").withColumn("chunk", chunk)
    placed = running_begin(words, "turn", "chunk", [lot, F.col("row"), F.col("doc"), F.col("copy")], F.col("size"))
    epochs = F.sequence(F.lit(0), F.greatest(F.ceil(F.try_divide("target", "source_size")) - 1, F.lit(0)).cast("int"))
    placed = placed.withColumn("epoch", F.explode(epochs)).withColumn("begin", F.col("begin") + F.col("epoch") * F.col("source_size"))
    end = F.least(F.col("begin") + F.col("size"), F.floor("target"))
    placed = placed.withColumn("end", end).where("end > begin")
    b = F.lit(block_words)
    blocks = placed.withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / b), F.floor((F.col("end") - 1) / b))))
    since = F.greatest(F.col("rank") * b, F.col("begin"))
    blocks = blocks.select("turn", "rank", "row", "copy", "doc", "epoch", (since - F.col("begin")).alias("from_word"),
                           (F.least((F.col("rank") + 1) * b, F.col("end")) - since).alias("words"))

    # The share of each source as a range of golden-ratio points; cells turn the range join into an equal join.
    total = F.sum("target").over(Window.partitionBy())
    until = F.floor(F.sum("target").over(Window.orderBy("turn")) / total * RANGE)
    shares = targets.where("target > 0").withColumn("until", until).withColumn(
        "since", F.coalesce(F.lag("until").over(Window.orderBy("turn")), F.lit(0))).where("until > since")
    width = RANGE // CELLS
    cells = shares.select("turn", "since", "until", F.explode(F.sequence(
        F.floor(F.col("since") / width), F.floor((F.col("until") - 1) / width))).alias("cell"))
    sources, all_words = targets.agg(F.count(F.lit(1)), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    # A source is at most a few slots behind its share at any time; the extra slots let it catch up.
    slots = int(all_words / block_words * 1.002) + 8 * sources + 8
    points = docs.sparkSession.range(slots).select(
        F.col("id").alias("slot"), (F.pmod(F.pmod("id", F.lit(RANGE)) * GOLDEN, F.lit(RANGE))).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") / width))
    taken = points.join(cells, "cell").where("point >= since and point < until").select(
        "slot", "turn", F.floor(F.col("slot") / CHUNK_ROWS).alias("chunk"))
    ranked = running_begin(taken, "turn", "chunk", ["slot"], F.lit(1)).select("turn", "slot", F.col("begin").alias("rank"))
    # Blocks without a slot take turns by rank after all others.
    behind = slots + F.col("rank") * sources + F.col("turn")
    schedule = blocks.join(ranked, ["turn", "rank"], "left").select(F.coalesce("slot", behind).alias("slot"), "row", "copy", "doc", "epoch", "from_word", "words")
    return measured, schedule


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as rows of ``docs``: each document as often as the schedule takes it, to the nearest whole number.

    Documents of sources above their share may be missing, others come twice.  Rows are those of ``docs``, with
    all their columns; null and empty texts are never taken.  Rows with the same key are taken equally often.
    """
    key, text = options.get("key", "doc_id"), options.get("text", "text")
    measured, schedule = mix_sources(docs, **options)
    times = taken_words(measured, schedule).groupBy(F.col("doc").alias("_doc")).agg(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("_times")).where("_times > 0")
    return (docs.where(F.length(text) > 0).join(times, F.col(key).eqNullSafe(F.col("_doc")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns]))


def taken_words(measured: DataFrame, schedule: DataFrame) -> DataFrame:
    """Adds ``taken`` to the measured documents: their words in the mix, repeats counted."""
    taken = schedule.groupBy(F.col("copy").alias("_copy")).agg(F.sum("words").alias("taken"))
    return measured.join(taken, F.col("copy") == F.col("_copy"), "left").select(measured["*"], F.coalesce("taken", F.lit(0)).alias("taken"))
