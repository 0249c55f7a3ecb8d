"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as one stream of words, which is cut
into equal blocks. The training order is a list of slots: slot ``i`` looks at the point
``i * golden ratio mod 1``, and the source whose share of the cumulative weights holds that point
supplies its next block. Any run of slots therefore holds every source very nearly in
proportion, and what a source gives in all is what its slots hold: its target to within a few blocks.
The slots of a source take its blocks in order and start over after the last.

Everything is a DataFrame expression. Running sums and ranks are taken inside small buckets and
shifted by the totals of the buckets before, so a source with a third of all rows is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.tables import empty_for_null, look_up, numbered, written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
_GOLDEN = 0.6180339887498949
_GOLDEN_2_20 = 0.6077874097403509  # fractional part of 2**20 golden ratios


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.regexp_count(empty_for_null(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def _half_bits(n: int) -> int:
    """Bits for about sqrt(n) buckets, so buckets and the list of buckets grow alike."""
    return n.bit_length() // 2 + 1


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words each source gives to the mix, from rows of ``source`` and ``size``.

    Sources in code-point order (NULL last) take ``weights`` in turn and share ``share`` times all
    words. No source gives more than ``MAX_REPEATS`` times its size; what it cannot give goes to
    the others by weight. One row per source: ``number``, ``source_size``, ``target``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("number"), F.lit(len(weights))) + 1)
    ranked = sources.withColumn("number", number).withColumn("weight", weight).withColumn("most", MAX_REPEATS * F.col("source_size").cast("double"))
    # Sources that reach their limit first come first; the level is what one unit of weight gets
    # when all before are at their limits.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "number")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - before) / left
    stepped = ranked.withColumn("level", level).withColumn("place", F.row_number().over(by_limit))
    free = F.col("level") * F.col("weight") < F.col("most")
    settled = stepped.withColumn("settled", F.min(F.when(free, F.struct("place", "level"))).over(everything)["level"])
    return settled.select("source", "number", "source_size", F.least("most", F.coalesce(F.col("settled") * F.col("weight"), "most")).alias("target"))


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The training order: ``slot``, source ``number`` and ``rank`` of the slot within its source."""
    spark = targets.sparkSession
    total, sources = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("number")).first()
    slots, cells = int(-(-total // block_words)), 4 * max(sources, 1)
    bucket_slots = 1 << _half_bits(slots)
    upto = Window.orderBy("number")
    shares = targets.where("target > 0").withColumn("high", F.sum("target").over(upto) / F.lit(total or 1.0)).withColumn(
        "low", F.coalesce(F.lag("high").over(upto), F.lit(0.0))
    )

    def cell(position: str) -> Column:
        return F.least(F.floor(F.col(position) * cells), F.lit(cells - 1))

    shares = shares.select("number", "low", "high", F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    i = F.col("slot")
    point = F.pmod(F.shiftright(i, 20) * F.lit(_GOLDEN_2_20) + F.pmod(i, F.lit(1 << 20)) * F.lit(_GOLDEN), F.lit(1.0))
    points = spark.range(slots).toDF("slot").withColumn("point", point).withColumn("cell", cell("point"))
    drawn = points.join(shares, "cell").where("point >= low and point < high").select("slot", "number")
    # A source too small to be drawn gets one slot at the end.
    late = targets.where("target > 0").select("number").join(drawn, "number", "left_anti").select((F.col("number") + slots).cast("bigint").alias("slot"), "number")
    drawn = written(drawn.union(late).withColumn("bucket", F.floor(F.col("slot") / bucket_slots)), "slots")
    ahead = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = drawn.groupBy("number", "bucket").count().withColumn("ahead", F.coalesce(F.sum("count").over(ahead), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy("number", "bucket").orderBy("slot")) - 1
    return drawn.withColumn("within", within).join(buckets, ["number", "bucket"]).select("slot", "number", (F.col("ahead") + F.col("within")).alias("rank"))


def _placed(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document's first word (``start``) in the shuffled stream of its source."""
    bucket = F.shiftright("shuffle", 64 - _half_bits(sized.count()))
    rows = written(
        look_up(sized, targets.withColumnRenamed("source", "of_source"), {"source": "of_source"}, F.col("row")).withColumn("bucket", bucket), "sized"
    )
    ahead = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("number", "bucket").agg(F.sum("size").alias("words")).withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0))).drop("words")
    order = Window.partitionBy("number", "bucket").orderBy("shuffle", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("within", F.coalesce(F.sum("size").over(order), F.lit(0))).join(buckets, ["number", "bucket"]).withColumn(
        "start", F.col("ahead") + F.col("within")
    )


def mix_report(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes from each document (``taken``), repeats counted.

    Reads ``doc_id``, ``text`` and ``source``. Each document comes with its size in words, the
    size and the target of its source, its position in the table (``row``), and the slot of the training
    order in which it begins (``slot``, NULL if it isn't taken). NULL sources form one source. Texts
    without words give nothing. Repeated rows are separate documents. The shuffle depends on ids and
    texts only, so reruns agree.
    """
    passes = _passes(docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row")), block_words)
    return passes.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))


def _passes(docs: DataFrame, block_words: int) -> DataFrame:
    """Every pass of the mix over every document: the ``words`` it takes and the ``slot`` where they begin.

    ``docs`` has a ``row`` number and is scanned once. ``begin`` is the first word's place in the stream.
    """
    sized = written(
        docs.select(
            F.col("doc_id"), F.col("source"), "row", n_words(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text").alias("shuffle"),
        ), "word-counts",
    )
    targets = written(source_targets(sized), "targets")
    schedule = written(_schedule(targets, block_words), "schedule")
    slots = schedule.groupBy(F.col("number").alias("of_number")).agg(F.count("slot").alias("blocks"))
    placed = look_up(_placed(sized, targets), written(slots, "source-blocks"), {"number": "of_number"}, F.col("row"))

    # Block r of a source holds words [r, r + 1) * block_words of its stream, repeated.
    begin, end = F.col("start") + F.col("pass") * F.col("source_size"), F.coalesce("blocks", F.lit(0)) * block_words
    passes = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))).withColumn("begin", begin)
    passes = passes.withColumn("words", F.greatest(F.least(F.col("size"), end - F.col("begin")), F.lit(0)))
    # Passes that take nothing match no slot; numbers of their own spread them over all tasks.
    block = F.when(F.col("words") > 0, F.floor(F.col("begin") / block_words)).otherwise(-1 - F.col("row"))
    return passes.withColumn("rank", block).select("row", "doc_id", "size", "source_size", "target", "number", "rank", "begin", "words").join(
        schedule, ["number", "rank"], "left"
    )


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    A document is taken whole: a pass of the mix that takes half of its words or more gives one copy.
    Every partition is a random part of the mix in training order, so each file written from it holds the
    sources in proportion from its start. One order over all files would shuffle every text once more.
    """
    rows = numbered(docs)
    passes = _passes(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), block_words)
    copies = passes.where("words > 0 and 2 * words >= size").select(F.col("row").alias("of"), "slot", "begin")
    return rows.join(written(copies, "copies"), F.col("row") == F.col("of")).sortWithinPartitions("slot", "begin").select("doc.*")
