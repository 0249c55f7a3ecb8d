"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests, insults and web pages included.
"""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm import bpe, exact_dedup, language, mixing, near_dedup, page_template, quality, tables, token_shards, toxicity, warc, weighted_minhash
from tabulon.llm import text_arrays as ta
from tabulon.llm.cuckoo import DigestIndex
from tabulon.llm.weighted_minhash import band_keys, signature

DOCS = "doc_id bigint, text string, lang string, source string, row string, counts int"


def words(rng: random.Random, n: int, prefix: str = "") -> str:
    return " ".join(prefix + "".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with NULLs, empty and long texts, equal and nearly equal texts, repeats and clashing names."""
    rng = random.Random(3)
    long = words(rng, 20_000)
    base = [words(rng, 120) for _ in range(30)]
    near = [b.rsplit(" ", 2)[0] + " changed ending" for b in base[:10]]
    texts = [None, "", "  \n", "one", long, long.upper(), *base, *near, base[0].title(), "a\nb\na\n\n b", "#### <|> " * 40]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", i) for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], (None, base[3], None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def brute_counts(text: str) -> tuple:
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_brute_force():
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab é字\n\t #") for _ in range(rng.randint(0, 80))) for _ in range(500)] + [None, ""]
    for size in (64, 1 << 20):
        found = []
        for _, _, part in ta.pieces(pa.array(texts), size):
            counts = quality.text_counts(part)
            found += zip(*(counts[c].tolist() for c in quality.COUNTS[:5]))
        assert found == [brute_counts(t or "") for t in texts]


def test_quality_report_and_filter(spark, docs):
    report = quality.quality_report(docs)
    rows = report.collect()
    assert len(rows) == docs.count()
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in rows)
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and good.count() == sum(r.kept for r in rows) > 30
    assert quality.quality_report(docs.limit(0)).count() == 0


def test_outlier_is_judged_by_its_group(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 100) + (" $$$" * 25 if i % 2 else ""), "en", f"s{i % 2}", "", 0) for i in range(600)]
    rows.append((600, words(rng, 100) + " $$$" * 25, "en", "s0", "", 0))
    verdict = {r.doc_id: r.kept for r in quality.quality_report(spark.createDataFrame(rows, DOCS)).collect()}
    assert not verdict[600] and all(verdict[i] for i in range(600))


def test_limits_follow_the_spread_of_each_source(spark):
    """The same text is usual where symbol rates vary and an outlier where no text has any."""
    rng = random.Random(4)
    odd = words(rng, 190) + " $$$$$" * 10
    rows = [(i, words(rng, 200) + " $$$$$" * (rng.randint(0, 10) if i % 2 else 0), "en", f"s{i % 2}", "", 0) for i in range(600)]
    rows += [(600, odd, "en", "s0", "", 0), (601, odd, "en", "s1", "", 0)]
    verdict = {r.doc_id: r.kept for r in quality.quality_report(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i, kept in verdict.items() if not kept] == [600]


def test_cuckoo_index_grows_and_deletes():
    index, digests = DigestIndex(capacity=8), [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, digest in enumerate(digests):
        assert index.get(digest) is None
        index.put(digest, (i,))
    assert index.resizes and index.size == 5000
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.get(d) for d in digests[:4]] == [None, (1,), None, (3,)]


def test_live_digests(spark):
    def frame(*names):
        return spark.createDataFrame([(bytearray(hashlib.sha256(n.encode()).digest()),) for n in names], "digest binary")

    left = exact_dedup.live_digests(frame("a", "b"), frame("b", "c", "c"), frame("a", "z"))
    assert {bytes(r.digest) for r in left.collect()} == {hashlib.sha256(n.encode()).digest() for n in "bc"}


def test_exact_duplicates_match_brute_force(spark, docs):
    source = docs.collect()
    groups = {}
    for r in source:
        groups.setdefault("".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or ""), []).append(r.doc_id)
    rows = exact_dedup.duplicate_report(docs).collect()
    assert len(rows) == len(source) and sum(r.kept for r in rows) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in rows:
        ids = by_digest[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_report(docs.limit(0)).count() == 0


def test_signature_agreement_is_weighted_jaccard():
    rng = np.random.default_rng(1)
    shingles = np.sort(rng.integers(0, 1 << 63, 3000, dtype=np.uint64))
    wa, wb = np.ones(3000), np.ones(3000)
    wa[:600], wb[:600], wb[2400:] = 3.0, 1.5, 0.5
    agree = (signature(shingles, wa) == signature(shingles, wb)).mean()
    assert abs(agree - np.minimum(wa, wb).sum() / np.maximum(wa, wb).sum()) < 0.12
    assert (band_keys(signature(shingles, wa)) == band_keys(signature(shingles, wa))).all()


def test_signature_of_weights_near_one(monkeypatch):
    rng = np.random.default_rng(2)
    shingles = np.sort(rng.integers(0, 1 << 63, 5000, dtype=np.uint64))
    weights = rng.uniform(0.98, 1.0, 5000)
    quick = signature(shingles, weights)
    monkeypatch.setattr(weighted_minhash, "NEARLY_ONE", 2.0)
    assert (signature(shingles, weights) == quick).all()


def test_every_shingle_counts_in_document_frequencies(spark):
    """A passage in 2 of 800 texts counts as much as it should, however the texts are split."""
    rng = random.Random(6)
    rare = "one passage of five words"
    rows = [(i, words(rng, 30) + (f" {rare}" if i in (3, 700) else "") + " the end of every text", None, None, "", 0) for i in range(800)]
    docs = spark.createDataFrame(rows, DOCS)
    shares = near_dedup.document_shares(docs.repartition(7))
    assert (shares == near_dedup.document_shares(docs.coalesce(1))).all()
    known = [near_dedup._shingles(ta.pieces(pa.array([t])).__next__()[2])[0] for t in (rare, "the end of every text")]
    weights = [near_dedup._weighted(s, shares)[1][0] for s in known]
    assert weights == pytest.approx([1 / (1 + 2 / 800), 1 / 2], abs=2e-3 / 2)


def test_near_duplicates_match_brute_force(spark, docs):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}

    source = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    sets = {r.doc_id: shingles(r.text) for r in source}
    group = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_report(docs).collect()}
    for a, x in sets.items():
        for b, y in sets.items():
            similarity = len(x & y) / len(x | y) if x | y else 1.0
            if similarity > 0.85 and (x or source[a].text == source[b].text):
                assert group[a] == group[b], (a, b, similarity)
            elif similarity < 0.6:
                assert group[a] != group[b], (a, b, similarity)
    kept = near_dedup.one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))
    assert near_dedup.near_duplicate_report(docs.limit(0)).count() == 0


def test_long_tables_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    rows, table = spark.range(100).withColumnRenamed("id", "key"), spark.range(50).selectExpr("id AS of", "2 * id AS double")
    found = tables.look_up(rows, table, {"key": "of"}, F.col("key"))
    assert "Broadcast" not in found._jdf.queryExecution().toString()
    assert found.agg(F.count("key"), F.sum("double")).first()[:] == (100, 2450)


def test_long_lists_of_row_numbers_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_IDS", 10)
    found = near_dedup._at_rows(spark.range(100), spark.range(50), "id", "left_anti")
    assert "Broadcast" not in found._jdf.queryExecution().toString() and found.count() == 50


def test_near_copies_among_texts_of_one_template(spark):
    """Texts of one template are a little too different to link; pairs that share more are near copies."""
    rng = random.Random(8)
    template = words(rng, 800)
    own = [words(rng, 56) for _ in range(600)]
    for i in range(0, 300, 2):
        own[i + 1] = own[i].rsplit(" ", 38)[0] + " " + words(rng, 38)
    rows = [(i, f"{template} {t}", None, None, "", 0) for i, t in enumerate(own)]
    group = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_report(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i in range(0, 300, 2) if group[i] != group[i + 1]] == []
    assert len(set(group.values())) == 600 - 150


def test_mix_reaches_targets(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.choice([0, 3, 40, 400])), None, rng.choice(["a", "b", "c", "c", "c", None]), "", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    report = mixing.mix_report(docs, block_words=4).collect()
    sizes, weights = Counter(), {"a": 3, "b": 1, "c": 2, None: 3}
    for r in rows:
        sizes[r[3]] += len(r[1].split())
    target, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= 2 * sizes[s]} or open_sources
        for s in full:
            target[s] = min(2 * sizes[s], unit * weights[s])
            left -= target[s]
        open_sources = open_sources - full
    source_of, taken = {r[0]: r[3] for r in rows}, Counter()
    for r in report:
        assert r.target == pytest.approx(target[source_of[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 3 * 4 for s in target)
    assert {(r.doc_id, r.taken) for r in report} == {(r.doc_id, r.taken) for r in mixing.mix_report(docs.repartition(5), block_words=4).collect()}
    assert mixing.mix_report(docs.limit(0)).count() == 0

    mixed = mixing.mixed_documents(docs, block_words=4)
    assert mixed.columns == docs.columns
    slots, first = {r.doc_id: r.slot for r in report}, {}
    for part, doc_id in mixed.select(F.spark_partition_id(), "doc_id").collect():
        first.setdefault(part, {}).setdefault(doc_id, slots[doc_id])
    assert all(list(part.values()) == sorted(part.values()) for part in first.values())

    monkeypatch.setattr(mixing, "_GOLDEN", 0.5)
    uneven = Counter()
    for r in mixing.mix_report(docs, block_words=4).collect():
        uneven[source_of[r.doc_id]] += r.taken
    assert any(abs(uneven[s] - target[s]) > 0.2 * target[s] for s in target)


def test_encoding_equals_the_tokenizers_library(spark, docs):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    codec, rng = bpe.codec(bpe.vocabulary()), random.Random(7)
    letters = list("  \n\t'sdrevmlATz019.,!_é字か٢½👩‍ß 　\x1c\x85") + ["<|endoftext|>", "'ll", "ing"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(2000)] + ["ab" * 900, ""]
    for text, expected in zip(texts, known.encode_batch(texts, add_special_tokens=False)):
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids
        assert codec.decode(ids) == text
    rows = bpe.encoded(docs, bpe.vocabulary()).collect()
    assert len(rows) == docs.count() and all(r.lossless and len(r.token_ids) == 4 * r.n_tokens for r in rows)


def test_archives_round_trip(spark):
    rows = [(3, "http://a/ü x", "<p>same"), (1, None, "<p>same"), (2, "http://b", None), (5, "http://c", ""), (None, "http://d", "x" * 100_000), (3, "http://a", "<p>same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_round_trip(pages).collect()), key=str)
    expected = []
    for (page_id, _, html), first in zip(rows, (1, None, None, 2, None, 1)):
        raw = (html or "").encode()
        expected.append((page_id or 0, len(raw), warc.payload_digest(raw), "revisit" if first else "response", first))
    assert found == sorted(expected, key=str)
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_archive_dictionary_and_validation():
    records = [warc.record_bytes("response", f"urn:page:{i}:0", "http://a", "2024-01-01T00:00:00Z", warc.payload_digest(p), len(p), p, None)
               for i in range(300) for p in [f"<html><p>page {i} of a made-up site {i * 7919}</p></html>".encode() * 3]]
    out = io.BytesIO()
    warc.write_archive(out, records)
    assert out.getvalue()[:4] == bytes.fromhex("5d2a4d18")
    assert [r.payload for r in warc.read_archive(io.BytesIO(out.getvalue()), chunk=777)] == [warc.parse_record(r).payload for r in records]
    for broken in (records[0][:-1], records[0].replace(b"WARC/1.1", b"HTTP/1.1"), records[0].replace(b"page 0", b"page 9"), records[0].replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(ValueError):
            warc.parse_record(broken)
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-5])))


def test_shards_hold_every_text_once(spark, docs, tmp_path):
    for size in (1, 2, 7, 1000):
        assert sorted(token_shards.permuted(np.arange(size), size, 9).tolist()) == list(range(size))
    index = token_shards.write_shards(docs, token_shards.vocabulary(), str(tmp_path), length=32).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    codec, found = bpe.codec(bpe.vocabulary()), Counter()
    sequences = {r.slot: next(token_shards.read_shard(r.path, 32, r.offset // 64)) for r in index}
    assert all(hashlib.sha256(sequences[r.slot].tobytes()).hexdigest() == r.sha256 for r in index)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in index:
        text = codec.decode(sequences[r.slot][: r.n_tokens].astype("<u4").tobytes())
        pieces = text.split("<|endoftext|>")
        found.update(len(p) for p in pieces)
        assert len([p for p in pieces if p]) <= len(r.doc_ids)
        assert all(any(p.replace("�", "") in texts[i] for i in r.doc_ids) for p in pieces)
    assert sum(n * k for n, k in found.items()) >= sum(len(r.text or "") for r in docs.collect())


def test_main_text_of_made_up_pages(spark):
    def page(i):
        return (f"<html><head><title>t</title></head><body><header>Site</header><nav><a>Menu {i}</a></nav><div id=wrap><div>Welcome to the site</div>"
                f"<h1>Story &amp; {i}</h1><p>Body <b>text</b>\n number {i} is long enough to be the main part<br>of it<script>x('<p>')</script>"
                f"<p>Second {i}<form>mail</form></div><div class='comments'><p>Nice {i}</p></div><footer>f</footer></body>")

    rows = [(i, "http://site.example/a", page(i)) for i in range(12)] + [(90, None, None), (91, "http://x", "plain < text"), (92, "http://y", "<article><p>A<p>B</article><p>no")]
    text = {r.page_id: r.text for r in page_template.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert text[4] == "Story & 4\nBody text number 4 is long enough to be the main part of it\nSecond 4"
    assert (text[90], text[91], text[92]) == ("", "plain < text", "A\nB")


def test_main_text_of_a_host_with_two_layouts_and_an_empty_page(spark):
    def page(i):
        story = f"Story {i} " + f"tells of matter {i} at length " * 8
        if i % 2:
            return f"<div class=x><p>All our shops</p><p>Open today</p></div><article class=a{i % 3}><p>{story}</p></article>"
        return f"<div class=y><p>Second layout</p></div><main><article class=summary><p>Short {i} of it</p></article><div class=content><p>{story}</p></div></main>"

    rows = [(i, "http://shop.example/a", page(i)) for i in range(40)] + [(40, "http://shop.example/b", ""), (41, "http://shop.example/c", "<p>Error")]
    text = {r.page_id: r.text for r in page_template.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(40):
        story = (f"Story {i} " + f"tells of matter {i} at length " * 8).strip()
        assert text[i] == (story if i % 2 else f"Short {i} of it\n{story}")
    assert (text[40], text[41]) == ("", "Error")


@pytest.mark.parametrize("source, expected", [
    ('<div class="layout has-sidebar"><article class="post tag-search"><p>Full text</article></div>', "Full text"),
    ('<div class="search"><article><p>Full text</article></div><div class="sidebar">Links</div>', "Full text"),
    ('<article>One <svg class="icon"/> two <p>three</p><svg><text>x</text></svg></article>', "One two\nthree"),
    ("<article><button>Go <p>one</p><button>x</button><p>two</p></article>", "Go\none\ntwo"),
    ("<main><article class=summary><p>Short</article><div class=content><p>The longer part</div></main>", "Short\nThe longer part"),
])
def test_no_part_of_an_article_is_lost(source, expected):
    assert "\n".join(text for _, text in page_template.read_page(source).blocks) == expected


def test_headings_that_repeat_inside_articles_stay(spark):
    """Made-up recipe pages: every article has the same headings, and every page the same menu."""

    def page(i):
        return f"<div>Start Shop</div><article><h2>Ingredients</h2><p>{i} eggs and flour</p><h2>Method</h2><p>Stir {i} times</p></article><p>All rights reserved</p>"

    pages = spark.createDataFrame([(i, "http://recipes/x", page(i)) for i in range(40)], "page_id bigint, url string, html string")
    for r in page_template.main_texts(pages).collect():
        assert r.text == f"Ingredients\n{r.page_id} eggs and flour\nMethod\nStir {r.page_id} times"


def test_cells_without_closing_tags():
    start = time.monotonic()
    for cell in ("<td>x", "<td><div>x", "<div>x", "<div>x</p></nav>"):
        blocks = page_template.read_page("<table><tr>" + cell * 100_000).blocks
        assert [text for _, text in blocks] == ["x"] * 100_000
        assert sum(len(path) for path in {path for path, _ in blocks}) < 5_000_000
    assert len({path for path, _ in page_template.read_page("<table><tr><td>a<td>b<tr><td>c<table><td>d</table>e</table>").blocks}) == 2
    assert time.monotonic() - start < 60


def test_toxicity_on_held_out_texts(spark):
    rng, rows, labels = random.Random(4), [], []
    for i in range(900):
        toxic = i % 5 == 0
        text = words(rng, 60) + (" you total blockhead " + words(rng, 20) if toxic else "")
        rows.append((i, text, None, None, "", 0))
        labels.append((i, int(toxic)))
    rows += [(None, None, None, None, "", 0), (901, "", None, None, "", 0)]
    report = toxicity.toxicity_report(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    held = [r for r in report if r.held_out and r.doc_id < 900]
    assert len(report) == len(rows) and len(held) > 200
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert all(r.predicted == 0 for r in report if r.doc_id in (None, 901))


def test_language_on_held_out_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ção", "lh", "os"], None: ["ka", "lo"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(12)), k, None, "", 0) for i in range(400) for k in [rng.choice(list(sounds))]]
    rows += [(500, None, "aa", None, "", 0), (501, "12 !", "aa", None, "", 0)]
    report = {r.doc_id: r for r in language.language_report(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(report[i].lang_pred == (k or "aa") for i, _, k, *_ in rows[:400])
    assert {report[i].lang_pred for i in (500, 501)} == {"und"}
    for n in (1, 2, 5, 12):
        code = language.codewords(n)
        assert len({tuple(row) for row in code}) == n


@pytest.fixture
def growing_cluster(spark, monkeypatch):
    """Change the number of cores that Spark splits files for after every written step."""
    from tabulon.llm import tables

    setting, cores = "spark.sql.leafNodeDefaultParallelism", iter([64, 3, 17, 1, 40] * 100)
    write = tables.written

    def written(*args, **kwargs):
        table = write(*args, **kwargs)
        spark.conf.set(setting, next(cores))
        return table

    for module in (tables, exact_dedup, near_dedup, mixing, warc):
        monkeypatch.setattr(module, "written", written)
    spark.conf.set(setting, 2)
    yield
    spark.conf.unset(setting)


def test_results_outlast_changes_of_the_cluster(spark, small_dir, growing_cluster):
    texts = spark.read.parquet(f"{small_dir}/documents.parquet")
    twice = texts.union(texts)
    distinct = texts.select(exact_dedup.text_digest(texts.text)).distinct().count()
    assert exact_dedup.without_copies(twice).count() == distinct
    report = near_dedup.near_duplicate_report(twice).collect()
    left = near_dedup.one_per_group(twice)
    assert left.count() == sum(r.kept for r in report) == len({r.group_id for r in report}) <= distinct
    assert {r.doc_id for r in mixing.mixed_documents(twice).select("doc_id", "text").collect()} <= {r.doc_id for r in texts.collect()}
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    records = warc.archive_round_trip(pages.union(pages)).collect()
    payloads = pages.selectExpr("sha1(coalesce(html, ''))").distinct().count()
    assert len(records) == 2 * pages.count() and sum(r.record_type == "response" for r in records) == payloads
