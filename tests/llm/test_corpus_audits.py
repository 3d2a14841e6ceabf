"""Source divergence, text quality and the conversation tree, against brute force or held-out rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from logscope.llm import conversation_trie, quality, source_divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, n long, value string, held string"


def documents(spark, rows: list[tuple]):
    """(text, lang, source) as documents with more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, *row, 1, "x", "y") for i, row in enumerate(rows)], DOCUMENTS)


def sources_apart(rows: list[tuple], min_texts: int, top: int) -> set:
    """The audit by its definition, one dense table per language."""
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(found)
        texts[lang].update(set(found))
    out = set()
    for lang in texts:
        kept = [t for t, n in texts[lang].items() if n >= min_texts]
        groups = {s: {t: c[t] for t in kept} for (other, s), c in counts.items() if other == lang}
        groups[None] = {t: sum(g[t] for g in groups.values()) for t in kept}
        share = {s: {t: 1 + 10**9 * (n + 5) // (sum(g.values()) + 5 * len(kept)) for t, n in g.items()} for s, g in groups.items()}
        for source in groups.keys() - {None}:
            pairs = [(sum(abs(share[source][t] - share[s][t]) for t in kept), s) for s in groups.keys() - {None, source}]
            terms = [(share[source][t] - share[None][t], t) for t in kept if groups[source][t] and share[source][t] > share[None][t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_source_audit_matches_dense_tables(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(" ".join(draw.choice(["Été", "x'y", "The", "the", "A1b", "日本", f"w{'abcdefgh'[draw.randrange(i % 7 + 1)]}"]) for _ in range(20)),
             draw.choice(["en", "de", None]), f"s{i % 5}") for i in range(150)]
    rows += [("the same Text", "en", f"s{i % 3}") for i in range(40)]  # copies, within a source and across sources
    rows += [(None, "en", "only empty"), ("", None, None), ("\x00 12 !?", "en", "no terms"), ("rare words", "fr", "a"), ("rare", "fr", "b")]
    monkeypatch.setattr(source_divergence, "MAX_HELD", 20)  # counts are passed on many times
    found = source_divergence.audit_sources(documents(spark, rows), min_texts=12, top_terms=4)
    got = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == sources_apart(rows, 12, 4)
    assert ("fr", "a", "pair", "b", 0, 1) in got  # no term is frequent enough


def test_source_audit_of_nothing(spark):
    assert source_divergence.audit_sources(documents(spark, [])).count() == 0


def test_quality_of_unseen_texts(spark):
    def text(i: int, good: bool) -> str:
        draw = random.Random(i)
        words = ["".join(draw.choices(["an", "der", "tion", "the", "ing", "ou"], k=3)) for _ in range(draw.randrange(30, 900))]
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(text(i, i % 4 > 0), "en", "a") for i in range(240)] + [(None, None, None), ("", "en", "a"), ("퟿ é", "en", "a")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(120)] + [(3, None, 1), (999, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 4 > 0) for i in range(120, 240)]
    assert sum(right) >= 114
    assert scores[240] == scores[241]


def test_quality_without_labels_of_both_kinds(spark):
    docs = documents(spark, [("some text", "en", "a"), ("other text", "en", "a")])
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert model is None
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5, 0.5]


def brute_trie(turns: list[tuple]) -> set:
    """The tree by its definition: every opening with all its members."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(found)] for c, found in own.items()}
    members = defaultdict(list)
    for conv in sorted(own):
        taken = zlib.crc32(str(conv).encode()) % 6
        path = own.get(conv - conv % 100, [])[:taken] + own[conv][taken:]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append((conv, len(path) == depth))
    out = set()
    for path, found in members.items():
        below = {p: m for p, m in members.items() if p[:len(path)] == path}
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(m) - 1) * len(p[-1][1]) for p, m in below.items() if p)
        ends = ",".join(str(c) for c, end in found if end)
        out.add((found[0][0], len(path), members[path[:-1]][0][0] if path else None, len(found), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [3, 1024])
def test_conversation_tree_matches_brute_force(spark, shard):
    draw = random.Random(5)
    turns = []
    for conv in [*range(0, 12), *range(100, 130), *range(205, 215), 100_000_000_000]:
        for turn in range(draw.randrange(1, 9)):
            turns.append((conv, turn, "user" if turn % 2 == 0 else None, draw.choice(["hi", "hello 日本", "", None, "ok"])))
    turns += [(7, None, "user", "first"), (7, 0, "user", "same place"), (7, 0, "user", "same place"), (300, 0, "ab", "c"), (301, 0, "a", "bc")]
    turns += [(400 + i, t, "user", f"long {t}") for i in (0, 1) for t in range(60)]
    frame = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, path int")
    paths = conversation_trie.restart_from_openings(conversation_trie.conversation_paths(frame))
    got = [tuple(r) for r in conversation_trie.prefix_trie(paths, shard).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_trie(turns)


def test_conversation_tree_of_nothing(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(conversation_trie.conversation_paths(frame)).count() == 0
