"""How the vocabulary of each source differs from other sources of its language.

Counting moves no text. Each task counts the terms of its texts exactly and writes them next to a
64-bit digest; the shuffles that add up counts carry digests and numbers only. The smallest and the
largest term behind each digest that is frequent enough show whether different terms share it; such
digests are split by counting them again by term. Terms return as text only in the report's rows.

All numbers are exact integers: a term's share in a group is ``1 + floor(10**9 * (n + 1) / (N + V))``
for ``n`` of ``N`` occurrences and ``V`` kept terms, and the distance of two shares ``p`` and ``q`` is
``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm import text_arrays as ta
from tabulon.llm.tables import empty_for_null, look_up, written

LEAST_TEXTS = 3
TOP_TERMS = 200
_BILLION = 10**9
_PIECE_BYTES = 8 << 20
TILE = 512
_HELD_SUMS = 1 << 21


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece of texts: occurrences (``n``) and texts of every term in each group (``lang_no``, ``source_no``)."""
    for batch in batches:
        groups = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1)
        for first, end, texts in ta.pieces(batch.column(2), _PIECE_BYTES):
            spans = ta.letter_runs(texts)
            if not len(spans.start):
                continue
            terms = ta.span_strings(texts, spans, lower=True).dictionary_encode()
            size = len(terms.dictionary)
            per_text, n = np.unique(spans.text * size + terms.indices.to_numpy(), return_counts=True)
            present, group = np.unique(groups[first:end], axis=0, return_inverse=True)
            keys, at = np.unique(group.reshape(-1)[per_text // size] * size + per_text % size, return_inverse=True)
            columns = [present[keys // size, 0], present[keys // size, 1], terms.dictionary.take(pa.array(keys % size))]
            columns += [np.bincount(at, n).astype(np.int64), np.bincount(at)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang_no", "source_no", "term", "n", "texts"])


def _kept(counts: DataFrame, *term: str) -> DataFrame:
    """Terms, told apart by the columns ``term``, in enough texts of a language, with their counts per source."""
    by_source = counts.groupBy("lang_no", "source_no", *term).agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    by_lang = by_source.groupBy("lang_no", *term).agg(F.sum("texts").alias("texts"), F.collect_list(F.struct("source_no", "n")).alias("counts"))
    return by_lang.where(F.col("texts") >= LEAST_TEXTS)


def _terms(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept terms of every language, and the text behind each digest that stands for a single term.

    Terms carry ``term`` only if their digest had to be split.
    """
    kept = written(_kept(counts, "digest").withColumn("term", F.lit(None).cast("string")), "frequent-digests")
    texts = counts.select("digest", "term").join(kept.select("digest").distinct(), "digest", "left_semi")
    texts = written(texts.groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last")), "digest-texts")
    shared = texts.where("text != last").select("digest")
    if not shared.isEmpty():
        split = _kept(counts.join(shared, "digest", "left_semi"), "digest", "term").select(*kept.columns)
        kept = written(kept.join(shared, "digest", "left_anti").unionByName(split), "kept-terms")
    return kept, texts.select(F.col("digest").alias("of_digest"), "text")


def _share(n: str, total: str) -> Column:
    """``1 + floor(10**9 * (n + 1) / total)``, exact for any bigint."""
    return F.expr(f"1 + (cast({_BILLION} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0))) div cast({total} as decimal(19, 0))")


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same in numpy for totals below 9 * 10**15, three digits at a time."""
    rest, found = n + 1, np.zeros(np.broadcast(n, total).shape, dtype=np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest = rest % total
    return found + 1


def _distances(terms: DataFrame, totals: dict[int, np.ndarray], size: int) -> DataFrame:
    """Summed distances (``value``) from every source (``source_no``) to every other (``other_no``), as partial sums.

    ``totals`` has ``N + V`` of each source by language. A language with very many sources is worked off
    in tiles of ``size`` of them, which bounds a task's memory.
    """
    shared = terms.sparkSession.sparkContext.broadcast(totals)

    def report(sums: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, tile), value in sums.items():
            one, other = (x.reshape(-1) for x in np.indices(value.shape))
            columns = [np.full(value.size, lang), one + tile * size, other, value.reshape(-1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["lang_no", "source_no", "other_no", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = defaultdict(lambda: 0)
        for batch in batches:
            langs, tiles = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            lists = batch.column(2)
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            source, n = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for lang, tile in sorted(set(zip(langs.tolist(), tiles.tolist()))):
                total = shared.value[lang]
                rows = np.flatnonzero((langs == lang) & (tiles == tile))
                for at in range(0, len(rows), step := max(1, (1 << 18) // len(total))):
                    some = rows[at : at + step]
                    counts = np.zeros((len(some), len(total)), dtype=np.int64)
                    own = np.isin(row, some)
                    counts[np.searchsorted(some, row[own]), source[own]] = n[own]
                    p = shares(counts, total)
                    within = range(tile * size, min((tile + 1) * size, len(total)))
                    sums[lang, tile] = sums[lang, tile] + np.stack([((p[:, a : a + 1] - p) ** 2 // p).sum(axis=0) for a in within])
            if sum(s.size for s in sums.values()) > _HELD_SUMS:
                yield from report(sums)
                sums.clear()
        yield from report(sums)

    sources = F.create_map(*[F.lit(x) for lang, total in totals.items() for x in (lang, (len(total) - 1) // size)])
    tiled = terms.select("lang_no", F.explode(F.sequence(F.lit(0), sources[F.col("lang_no")])).alias("tile"), "counts")
    return tiled.mapInArrow(compare, "lang_no bigint, source_no bigint, other_no bigint, value bigint")


def _top_terms(terms: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms of each group that its language uses less, up to rank ``TOP_TERMS``."""
    whole = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, c: total + c["n"]).alias("lang_n")
    each = terms.select("lang_no", "digest", "term", whole, F.inline("counts")).join(F.broadcast(groups), ["lang_no", "source_no"])
    p, q = _share("n", "total"), _share("lang_n", "lang_total")
    above = each.withColumn("p", p).withColumn("q", q).where("p > q").select("lang", "source", "digest", "term", F.expr("(p - q) * (p - q) div q").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Ties with the last rank stay until the terms are known as text.
    candidates = written(above.withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= TOP_TERMS).drop("rank"), "top-terms")
    named = candidates.join(texts, F.col("digest") == F.col("of_digest"), "left").withColumn("item", F.coalesce("term", "text"))
    by_text = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return named.withColumn("rank", F.row_number().over(by_text)).where(F.col("rank") <= TOP_TERMS).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")


def term_digest(term: Column) -> Column:
    """The 64-bit digest that stands for a term while it is counted."""
    return F.xxhash64(term)


def divergence_report(docs: DataFrame, digest: Callable[[Column], Column] = term_digest, tile: int = TILE) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Terms are runs of letters A-Z (lower-cased) and characters beyond ASCII, kept if ``LEAST_TEXTS`` documents
    of the language have them. Each group (``lang``, ``source``) gets rows of two kinds (``part``): ``pair`` ranks
    the language's other sources by their summed distance over all kept terms, ``term`` the group's terms that
    have a larger share there than in the language, up to rank ``TOP_TERMS``. Ties go by ``item``.

    Reads ``text``, ``lang`` and ``source``; NULL counts as the empty text in each. Repeated rows are separate
    documents. A language without kept terms has distance 0 between all sources. Other columns are ignored.
    Sources are held as one number each on the driver; the report has a row for every two of them.
    Tasks compare up to ``tile`` sources at a time with all others.
    """
    docs = docs.select(*[empty_for_null(F.col(c)).alias(c) for c in ("lang", "source", "text")])
    sources = docs.select("lang", "source").distinct()
    numbers = {"lang_no": F.dense_rank().over(Window.orderBy("lang")) - 1, "source_no": F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1}
    sources = written(sources.withColumns(numbers), "sources")
    numbered = look_up(docs, sources.withColumnsRenamed({"lang": "of_lang", "source": "of_source"}), {"lang": "of_lang", "source": "of_source"}, F.col("text"))
    counts = numbered.select(F.col("lang_no").cast("bigint"), F.col("source_no").cast("bigint"), "text").mapInArrow(
        _count_terms, "lang_no bigint, source_no bigint, term string, n bigint, texts bigint"
    )
    counts = written(counts.withColumn("digest", digest(F.col("term")).cast("bigint")), "term-counts")
    terms, texts = _terms(counts)

    kept = terms.groupBy("lang_no").agg(F.count("digest").alias("kept"))
    used = terms.select("lang_no", F.inline("counts")).groupBy("lang_no", "source_no").agg(F.sum("n").alias("used"))
    zero = F.lit(0).cast("bigint")
    every = Window.partitionBy("lang_no")
    groups = sources.join(used, ["lang_no", "source_no"], "left").join(kept, "lang_no", "left").fillna(0, ["used", "kept"])
    groups = written(groups.withColumn("total", F.col("used") + F.col("kept")).withColumn("lang_total", F.sum("used").over(every) + F.col("kept")), "groups")
    totals: dict[int, list[int]] = defaultdict(list)
    for row in groups.where("kept > 0").orderBy("lang_no", "source_no").select("lang_no", "total").toLocalIterator():
        totals[row.lang_no].append(row.total)

    others = groups.select("lang_no", F.col("source_no").alias("other_no"), F.col("source").alias("item"))
    pairs = groups.select("lang_no", "source_no", "lang", "source").join(others, "lang_no").where("source_no != other_no")
    if totals:
        found = _distances(terms, {lang: np.array(total, dtype=np.int64) for lang, total in totals.items()}, tile)
        sums = found.groupBy("lang_no", "source_no", "other_no").agg(F.sum("value").alias("value"))
        pairs = pairs.join(sums, ["lang_no", "source_no", "other_no"], "left")
    else:
        pairs = pairs.withColumn("value", zero)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("value", F.coalesce("value", zero)).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.union(_top_terms(terms, texts, groups.select("lang_no", "source_no", "lang", "source", "total", "lang_total")))
