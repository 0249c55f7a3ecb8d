"""Quality rules whose cut-offs follow the data: thresholds per language and source.

Fixed cut-offs ("at most 10 % symbols") fail on sources that are unusual by nature. Here every
text gets a few rates, each (language, source) group gets a mergeable quantile sketch per rate,
and a text is rejected when a rate lies far outside the range usual for its group. Sketches
merge, so a group that is too small to judge by itself borrows the sketch of its language or of
the whole corpus, and the sketches of separate loads can be kept and merged later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.llm import text_arrays as ta
from tabulon.llm.tables import look_up, written

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

# Rates judged against the group: the count, what it is a share of, and how much one event adds to it.
# A sentence said twice makes some 30 repeated words at once, an abbreviation some 4 capitals.
RATES = {
    "symbol_rate": ("n_symbols", "word_chars", 1),
    "dup_line_rate": ("n_dup_lines", "n_lines", 1),
    "repeat_rate": ("n_repeat_words", "n_words", 30),
    "capital_rate": ("n_capitals", "word_chars", 4),
    "mark_rate": ("n_marks", "word_chars", 1),
    "word_length": ("word_chars", "n_words", 1),
}
TAIL, WIDTH, ERRORS = 0.2, 4.0, 4.0
TWO_SIDED = ("word_length",)

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_IS_CAPITAL = np.zeros(256, dtype=bool)
_IS_CAPITAL[ord("A") : ord("Z") + 1] = True
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[[ord(c) for c in "!?=_~^\\/{}[]@+"]] = True


def text_counts(texts: ta.Texts) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for every text."""
    n, data = len(texts), texts.data
    words, lines = ta.words(texts), ta.lines(texts)

    def bytes_per_text(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[texts.starts[1:]] - total[texts.starts[:-1]]

    word_start = np.concatenate([[0], np.cumsum(~ta.IS_SPACE[data])])
    lines_kept = word_start[lines.end] > word_start[lines.start]
    lines = ta.Spans(lines.start[lines_kept], lines.end[lines_kept], lines.text[lines_kept])
    line_keys = ta.within_text(ta.span_hashes(texts, lines), lines.text)

    windows, first = ta.window_hashes(ta.span_hashes(texts, words), words.text, 3)
    again = first[ta.occurs_again(ta.within_text(windows, words.text[first]))]
    covered = np.zeros(len(words.start), dtype=bool)
    for k in range(3):
        covered[again + k] = True

    return {
        "n_words": ta.count_per_text(words.text, n),
        "word_chars": bytes_per_text(~ta.IS_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": bytes_per_text(_IS_SYMBOL[data]),
        "n_dup_lines": ta.count_per_text(lines.text[ta.earlier_equal(line_keys)], n),
        "n_repeat_words": ta.count_per_text(words.text[covered], n),
        "n_lines": ta.count_per_text(lines.text, n),
        "n_capitals": bytes_per_text(_IS_CAPITAL[data]),
        "n_marks": bytes_per_text(_IS_MARK[data]),
    }


def with_counts(docs: DataFrame, *keep: Column, text_col: str = "text") -> DataFrame:
    """``row``, a struct of the ``keep`` columns, and ``counts`` of each whole text."""
    source = docs.select(F.struct(*keep).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in ta.pieces(batch.column(1)):
                counts = text_counts(texts)
                columns = [pa.array(counts[c].astype(np.int64)) for c in COUNTS]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.StructArray.from_arrays(columns, list(COUNTS))],
                    names=["row", "counts"],
                )

    counts_type = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    return source.mapInArrow(count, T.StructType([source.schema["row"], T.StructField("counts", counts_type)]))


def _rates() -> Column:
    """The rates named in ``RATES`` as one struct; they are NULL for a text without words."""

    return F.struct(
        *[(F.col(f"counts.{count}") / F.nullif(F.col(f"counts.{of}"), F.lit(0))).alias(rate) for rate, (count, of, _) in RATES.items()]
    )


def base_failed() -> Column:
    """Too short to judge (under 50 words), or more than half of the words repeat themselves."""
    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def sketch_groups(counted: DataFrame, lang: str = "row.lang", source: str = "row.source") -> DataFrame:
    """One row per (language, source): ``n`` texts and a KLL quantile sketch per rate.

    Only texts that pass the base rules are counted, so junk cannot widen its own limits. Rows
    of separate loads can be appended: ``thresholds`` merges whatever sketches it is given.
    """
    usable = counted.where(~base_failed()).select(F.col(lang).alias("lang"), F.col(source).alias("source"), _rates().alias("rates"))
    return usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(f"rates.{r}").alias(r) for r in RATES]
    )


def thresholds(groups: DataFrame, width: float = WIDTH, least: int = 200) -> DataFrame:
    """Median (``mid``), lower and upper limit of every rate per (language, source).

    A limit lies ``width`` spreads from the median; the spread is the distance from the median
    to the tail quantile on that side, so up to a fifth of a group may be junk without moving its
    limits far. A group of fewer than ``least`` texts takes the limits of its language, or of the
    corpus if that is small too.
    """

    def merged(*keys: str) -> DataFrame:
        sketches = groups.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATES]).where("n > 0")
        limits = []
        for rate in RATES:
            low, mid, high = (F.kll_sketch_get_quantile_double(F.col(rate), F.lit(q)) for q in (TAIL, 0.5, 1 - TAIL))
            lower = mid - width * (mid - low) if rate in TWO_SIDED else F.lit(float("-inf"))
            limits.append(F.struct(lower.alias("low"), mid.alias("mid"), (mid + width * (high - mid)).alias("high")).alias(rate))
        return sketches.select(*keys, "n", F.struct(*limits).alias("limits"))

    own = merged("lang", "source")
    by_lang = merged("lang").select(F.col("lang").alias("of_lang"), F.col("n").alias("lang_n"), F.col("limits").alias("lang_limits"))
    overall = merged().select(F.col("limits").alias("all_limits"))
    return (
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(F.broadcast(overall), F.lit(True), "left")  # one row
        .select(
            F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
            F.when(F.col("n") >= least, F.col("limits"))
            .when(F.col("lang_n") >= least, F.col("lang_limits"))
            .otherwise(F.col("all_limits")).alias("limits"),
        )
    )


def judge(counted: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to counted texts, given the limits of every group.

    A text is kept when it passes the base rules and every rate lies within its group's limits. A rate
    counted on a short text is uncertain, so it may pass a limit by ``ERRORS`` standard errors: those of
    a count of independent events at the group's usual rate.
    """
    keyed = counted.withColumns({"__lang": F.col(f"row.{lang}"), "__source": F.col(f"row.{source}")})
    joined = look_up(
        keyed, limits, {"__lang": "group_lang", "__source": "group_source"}, F.struct("counts", F.monotonically_increasing_id())
    ).withColumn("rates", _rates())
    usual = F.lit(True)
    for rate, (_, of, event) in RATES.items():
        value, limit, size = F.col(f"rates.{rate}"), F.col(f"limits.{rate}"), F.col(f"counts.{of}")
        error = ERRORS * F.sqrt(event * (limit["mid"] * size + event)) / F.nullif(size, F.lit(0))
        usual &= F.coalesce(value.between(limit["low"] - error, limit["high"] + error), F.lit(True))
    return joined.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & usual}).select(
        "row", "counts", "base_failed", "kept"
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document, from columns ``doc_id``, ``text``, ``lang``, ``source``.

    NULL and empty texts have no words and fail the base rules. NULL languages and sources form
    groups of their own. Repeated rows are judged like any other; other columns are ignored.
    """
    counted = written(with_counts(docs, *[F.col(c) for c in ("doc_id", "lang", "source")]), "quality-counts")
    limits = written(thresholds(written(sketch_groups(counted), "quality-sketches")), "quality-limits")
    return judge(counted, limits).select(
        "row.doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept",
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns."""
    groups = sketch_groups(with_counts(docs, F.col("lang"), F.col("source")))
    limits = written(thresholds(written(groups, "quality-sketches")), "quality-limits")
    every_column = [F.col(f"`{c}`") for c in docs.columns]
    return judge(with_counts(docs, *every_column), limits).where("kept").select("row.*")
