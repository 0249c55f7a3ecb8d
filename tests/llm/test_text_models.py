"""Vocabulary distances, token alignment and context-tree scores against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm import alignment, context_tree, divergence
from tabulon.llm import text_arrays as ta

DOCS = "doc_id bigint, text string, lang string, source string, row string, n int, digest string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with NULLs, empty and long texts, many languages, repeats and clashing column names."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeinorstÉé字") for _ in range(rng.randint(1, 5))) for _ in range(150)]

    def text(n: int, skew: float) -> str:
        return "".join(vocabulary[int(150 * rng.random() ** skew)].title() + rng.choice([" ", "  ", "\n", "-7 ", ", "]) for _ in range(n))

    rows = [(i, text(rng.randint(1, 80), 1 + i % 4), ["en", "de", None][i % 3], f"s{i % 4}" if i % 5 else None, "x", i, "y") for i in range(120)]
    rows += [(200, None, "en", "s9", "", 0, ""), (201, "", "xx", "s1", "", 0, ""), (202, "alone here", "xx", "s2", "", 0, "")]
    rows += [(203, text(20_000, 2), "en", "s1", "", 0, ""), (204, "ab" * 30_000, "en", "s1", "", 0, ""), (None, "no id", None, None, None, None, None)]
    rows += [rows[3], rows[3]]
    return spark.createDataFrame(rows, DOCS)


def brute_divergence(rows) -> set[tuple]:
    texts, counts, groups = Counter(), defaultdict(Counter), defaultdict(set)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(r.text or ""))
        lang, source = r.lang or "", r.source or ""
        groups[lang].add(source)
        counts[lang, source].update(terms)
        texts.update((lang, t) for t in set(terms))
    report = set()
    for lang, sources in groups.items():
        kept = [t for (own, t), n in texts.items() if own == lang and n >= 3]

        def share(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (p[s][t] - whole[t]) ** 2 // whole[t]) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                report |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found, 1) if part == "pair" or rank <= 200}
    return report


@pytest.mark.parametrize("digest", [divergence.term_digest, F.length, lambda term: F.lit(1)], ids=["wide", "shared", "one"])
def test_divergence_matches_brute_force(spark, docs, digest):
    found = divergence.divergence_report(docs, digest).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_divergence(docs.collect())
    assert divergence.divergence_report(docs.limit(0), digest).count() == 0


def test_divergence_in_tiles(docs):
    assert {tuple(r) for r in divergence.divergence_report(docs, tile=2).collect()} == brute_divergence(docs.collect())


def test_shares_are_exact():
    rng = random.Random(1)
    for _ in range(2000):
        total = rng.randint(1, 9 * 10**15)
        n = rng.randint(0, total - 1)
        assert divergence.shares(np.int64(n), np.int64(total)) == 1 + 10**9 * (n + 1) // total


def test_common_ends_in_stretches():
    rng = random.Random(2)
    for size in (1, 5, 60, 400):
        for share in (0.3, 0.9, 0.99):
            a, b = ([i for i in range(size) if rng.random() < share] + [size] for _ in range(2))
            stretches = alignment.common_stretches(a, b)
            both = [(i + k, j + k) for i, j, n in stretches for k in range(n)]
            assert both == [(a.index(x), b.index(x)) for x in sorted(set(a) & set(b))]


def brute_alignment(rows) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    texts, links = [], Counter()
    for r in rows:
        groups = []
        if r.text:
            a, b = one.encode(f" {r.text}", add_special_tokens=False), two.encode(r.text)
            pieces = [two.id_to_piece(i) for i in b]
            sizes = [1 if re.fullmatch(r"<0x..>", p) else len(p.replace("▁", " ").encode()) for p in pieces]
            joined = b"".join(bytes([int(p[3:5], 16)]) if re.fullmatch(r"<0x..>", p) else p.replace("▁", " ").encode() for p in pieces)
            if joined == f" {r.text}".encode():
                letters = {c: i for i, c in enumerate(alignment.byte_letters())}
                a_ends = np.cumsum([sum(c in letters for c in t) for t in a.tokens]).tolist()
                b_ends = np.cumsum(sizes).tolist()
                cuts = sorted(set(a_ends) & set(b_ends))
                groups = [([], []) for _ in cuts]
                for k, (ids, ends) in enumerate(((a.ids, a_ends), (b, b_ends))):
                    for i, end in zip(ids, ends):
                        groups[bisect_left(cuts, end)][k].append(i)
        texts.append((r.doc_id, groups))
        links.update((a[-1], b[-1]) for a, b in groups)
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    report = []
    for doc_id, groups in texts:
        own = [(a[-1], b[-1]) for a, b in groups]
        named = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        report.append((
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own), sum(links[x] == best[x[1]] for x in own),
            sum(links[x] for x in own), hashlib.sha256(named.encode()).hexdigest() if groups else "",
        ))
    return sorted(report, key=str)


def test_alignment_matches_brute_force(spark, docs):
    odd = spark.createDataFrame([(300, "a  b\t\tc <|endoftext|> <s>"), (301, " ﬁ ①  x"), (302, "\U0001f600 é\r\n"), (303, "▁x")], "doc_id bigint, text string")
    rows = docs.select("doc_id", "text").union(odd)
    expected = brute_alignment(rows.collect())
    assert sum(r[1] > 0 for r in expected) > 100
    for known in (alignment.KNOWN_PAIRS, 20):  # with few known pairs, the links of the others are joined
        assert sorted(map(tuple, alignment.alignment_report(rows, alignment.vocabularies(), known).collect()), key=str) == expected
    clashing = rows.withColumns({"link": F.lit("x"), "row": F.lit(1), "n_a": F.lit(0)})
    assert sorted(map(tuple, alignment.alignment_report(clashing, alignment.vocabularies()).collect()), key=str) == expected
    assert alignment.alignment_report(rows.limit(0), alignment.vocabularies()).count() == 0


class BruteTree:
    """Context-tree weighting by recursion over dictionaries, one decision at a time."""

    def __init__(self, texts: list[bytes]):
        self.counts = defaultdict(lambda: [0, 0])
        for text in texts:
            for context, known, bit in self.decisions(text):
                for depth in range(context_tree.DEPTH + 1):
                    self.counts[context[:depth], known][bit] += 1
        self.longer = defaultdict(set)
        for context, known in self.counts:
            if context:
                self.longer[context[:-1], known].add(context)
        self.known: dict[tuple, float] = {}

    @staticmethod
    def decisions(text: bytes):
        padded = b"\n" * context_tree.DEPTH + text
        for i, byte in enumerate(text):
            bits = f"{byte:08b}"
            for k in range(8):
                yield padded[i : i + context_tree.DEPTH][::-1], bits[:k], int(bits[k])

    @staticmethod
    def log_kt(zeros: int, ones: int) -> float:
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weighted(self, context: bytes, known: str) -> float:
        if (context, known) not in self.known:
            own = self.log_kt(*self.counts[context, known])
            if len(context) < context_tree.DEPTH:
                own = np.logaddexp(own, sum(self.weighted(c, known) for c in self.longer[context, known])) - math.log(2)
            self.known[context, known] = own
        return self.known[context, known]

    def probability(self, context: bytes, known: str, bit: int, depth: int = 0) -> float:
        at = context[:depth], known
        if at not in self.counts:
            return 0.5
        counts = self.counts[at]
        own = (counts[bit] + 0.5) / (sum(counts) + 1)
        if depth == context_tree.DEPTH or (context[: depth + 1], known) not in self.counts:
            return own
        stop = math.exp(self.log_kt(*counts) - math.log(2) - self.weighted(*at))
        return stop * own + (1 - stop) * self.probability(context, known, bit, depth + 1)

    def score(self, text: bytes) -> float:
        return sum(math.log10(self.probability(*decision)) for decision in self.decisions(text))


def test_scores_match_brute_force(docs):
    small = docs.where("doc_id not in (203, 204) or doc_id is null")
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", lower(r.text or ""))) for r in small.collect()]
    learn = [i is None or zlib.crc32(str(i).encode()) % 5 != 1 for i, _ in rows]
    streams = [" ".join(w).encode() + b"\n" for _, w in rows]
    tree = BruteTree([s for s, own in zip(streams, learn) if own])
    tokens = Counter(t for (_, w), own in zip(rows, learn) if own for t in [*w, "\n"])
    total = sum(tokens.values())
    expected = []
    for (doc_id, w), own, stream in zip(rows, learn, streams):
        counts = [tokens[t] for t in [*w, "\n"]]
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (len(tokens) + 1))) for c in counts)
        expected.append((doc_id, not own, len(counts), sum(c > 0 for c in counts), total, base, tree.score(stream)))
    found = context_tree.score_report(small).collect()
    assert len(found) == len(expected)
    for one, two in zip(sorted(map(tuple, found), key=str), sorted(expected, key=str)):
        assert one[:5] == two[:5] and one[5:] == pytest.approx(two[5:], rel=1e-9)


def test_scores_of_long_and_missing_texts(spark, docs):
    rows = {r.doc_id: r for r in context_tree.score_report(docs).collect()}
    assert rows[204].n_tokens == 2 and rows[204].score > rows[203].score
    assert rows[200][2:] == rows[201][2:] and rows[200].n_tokens == 1
    assert context_tree.score_report(docs.limit(0)).count() == 0
    untaught = context_tree.score_report(docs.where("doc_id = 202"), F.lit(False)).first()
    assert untaught.n_known == 0 and untaught.score == pytest.approx(-len("alone here\n") * 8 * math.log10(2))


def test_next_byte_probabilities_add_up():
    texts = [b"the cat sat on the mat\n", b"the dog sat\n"]
    tree = BruteTree(texts)
    for context in (b"\n\n\n\n\n", b"eht\n\n", b"zzzzz"):
        whole = sum(math.prod(tree.probability(context, "".join(bits[:k]), int(bits[k])) for k in range(8)) for bits in product("01", repeat=8))
        assert whole == pytest.approx(1)


def test_log_gamma_of_halves():
    k = np.array([1, 2, 3, 4, 5, 101, 131071, 131072, 10**7, 10**12])
    assert context_tree.log_gamma_half(k) == pytest.approx([math.lgamma(x / 2) for x in k.tolist()], rel=1e-12)


def test_byte_strings_follow_each_text():
    for _, _, texts in ta.pieces(pa.array(["ab  C \n", None, " ", "x"])):
        keys, text = context_tree.byte_strings(texts, ta.words(texts))
        found = defaultdict(list)
        for key, t in sorted(zip(keys.tolist(), text.tolist()), key=lambda x: x[1]):
            raw = key.to_bytes(6, "big")
            found[t].append(raw[4::-1] + raw[5:])
        assert sorted(found[0]) == sorted((b"\n\n\n\n\nab c\n")[i : i + 6] for i in range(5))
        assert found[1] == found[2] == [b"\n" * 6] and len(found[3]) == 2
