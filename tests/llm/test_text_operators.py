"""Text operators on small tables built here (all texts are made up), against brute force, round trips or held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.llm import (components, decontamination, jaccard, language_model, mixing, relative_parsing, suffix_buckets, token_files, toxicity,
                          urls, vectors)
from logscope.llm.common import text_bytes
from logscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, n long, `set` string, score string"


def words(seed: int, count: int, vocabulary: int = 3000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


def table(spark, texts: list[tuple]):
    """Documents of (id, text[, source]) with more columns whose names the operators use themselves."""
    return spark.createDataFrame([(t[0], t[1], t[2] if len(t) > 2 else "a", 1, "x", "y") for t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base, passage = words(1, 300), words(2, 80)
    edited = base.split()
    edited[100], edited[200] = "other", "words"
    odd = [(1, base), (2, base), (3, " ".join(edited)), (4, words(3, 120) + " " + passage + " " + words(4, 60)),
           (5, words(5, 40) + "\n" + passage + "\t" + words(6, 50)), (6, None), (7, ""), (8, " \n"), (9, "Two Words"), (10, "two words"),
           (11, "é" * 150), (12, "é" * 150 + " end"), (13, passage[:150])]
    return odd + [(20 + i, base + f" tail{i} " + words(50 + i, i)) for i in range(12)]


def removed(texts: list[tuple], window: int, by_word: bool) -> dict:
    """Repeated stretches by looking at every window."""
    seen, out = {}, {}
    for key, text in sorted(texts, key=lambda t: t[0]):
        symbols = (text or "").encode().split() if by_word else (text or "").encode()
        gone = [False] * len(symbols)
        for p in range(len(symbols) - window + 1):
            run = tuple(symbols[p:p + window])
            if run in seen and (not by_word or seen[run] != key):
                gone[p:p + window] = [True] * window
            seen.setdefault(run, key)
        kept = b" ".join(w for w, g in zip(symbols, gone) if not g) if by_word else bytes(b for b, g in zip(symbols, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[key] = (len(symbols), sum(gone), hashlib.sha256(kept).hexdigest()) + (() if by_word else (spans,))
    return out


def test_repeated_passages_match_brute_force(spark, texts):
    rows = relative_parsing.remove_repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == removed(texts, 50, True)


def test_repeated_strings_match_brute_force(spark, texts):
    rows = suffix_buckets.remove_repeated_strings(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256, r.n_spans) for r in rows} == removed(texts, 100, False)


def test_similar_groups_match_brute_force(spark, texts):
    sets = {}
    for key, text in texts:
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    rows = jaccard.group_similar(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), group[k]) for k in sets}
    kept = jaccard.keep_first_of_groups(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and kept.columns == table(spark, []).columns


def test_one_row_stays_of_repeated_ids(spark):
    one, two, three = words(90, 60), words(91, 60), words(92, 60)
    rows = [(1, one), (1, one), (2, one), (2, two), (2, three), (3, three), (4, ""), (4, ""), (None, one)]
    kept = jaccard.keep_first_of_groups(table(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (2, three), (4, ""), (None, one)], key=str)


def test_trie_overlaps_equal_set_overlaps():
    draw = np.random.default_rng(5)
    probe = np.unique(draw.integers(0, 300, 150))
    sets = [np.unique(np.concatenate([probe[draw.random(len(probe)) < p], draw.integers(0, 300, 20)])) for p in np.linspace(0.3, 1, 60)]
    expected = [100 * len(np.intersect1d(probe, s)) >= 75 * len(np.union1d(probe, s)) for s in sets]
    assert jaccard.overlaps_in_trie(probe, sets, 75).tolist() == expected


def test_components_that_no_single_task_sees_whole(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    order = np.random.default_rng(5).permutation(150).tolist()
    chain = [(a, b) for a, b in zip(order, order[1:])]
    rows = chain + chain[:20] + [(7, 7), (-3, 200), (200, 201), (300, 300)]
    edges = spark.createDataFrame(rows, "a long, b long").repartition(4)
    found = sorted(tuple(r) for r in connected_components(edges).select("node", "component").collect())
    assert found == [(-3, -3)] + [(i, 0) for i in range(150)] + [(200, -3), (201, -3)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(draw.normal(size=(60, 6)))]
    rows += [(100 + i, (np.array(rows[i % 6][1]) * 3 + draw.normal(size=6) * 0.05).tolist(), i % 2) for i in range(30)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 6, 0), (204, [float("nan")] * 6, 0), (205, [], 0)]
    rows += [(206, [None, *rows[0][1][1:]], 0), (207, [float("inf"), *rows[0][1][1:]], 0)]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = {a: {b for b in unit if b != a and rows_label[b] == rows_label[a] and unit[a] @ unit[b] >= 0.98}
            for rows_label in [{k: label for k, _, label in rows}] for a in unit}
    group = {k: k for k, _, _ in rows}
    for _ in rows:
        for a in near:
            group[a] = min([group[a], *(group[b] for b in near[a])])
    frame = spark.createDataFrame([(*r, "z") for r in rows], "vec_id long, embedding array<double>, label int, key string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.link_vectors(frame).collect()}
    assert found == {k: (len(near.get(k, ())), group[k], group[k] == k) for k in group}


def test_benchmark_passages_with_replaced_words(spark):
    item, short = words(70, 40), words(71, 13)
    changed = item.split()
    for i in range(3, 40, 9):
        changed[i] = "changed"
    docs = table(spark, [(1, words(72, 90) + " " + item.upper()), (2, words(73, 30) + ", " + ", ".join(changed)), (3, words(74, 200)),
                         (4, None), (5, ""), (6, short), (7, " ".join(item.split()[:11])), (1, item)])
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (6, 2)}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()) == [3, 4, 5, 7]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_every_layout_of_replaced_words_is_found(spark):
    items = {n: [f"i{n}x{j}" for j in range(n)] for n in range(1, 21)} | {40: [f"long{j}" for j in range(40)]}
    docs, expected = [], set()
    for n, item in items.items():
        start, size = (10, 20) if n == 40 else (0, n)
        for gone in itertools.combinations(range(size), size // 5):
            expected.add((len(docs), n, size - len(gone)))
            docs.append((len(docs), " ".join("changed" if j in gone else item[start + j] for j in range(size))))
        if n < 40:  # one more word replaced than the share allows
            docs.append((len(docs), " ".join(["changed"] * (n // 5 + 1) + item[n // 5 + 1:])))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.matched) for r in found.collect()} == expected


def test_mixing_reaches_targets(spark):
    docs = [(i, words(i, 5 + i % 40), ["a", "b", None][i % 3]) for i in range(300)] + [(900, None, "a"), (901, "", "b"), (0, words(0, 5), "a")]
    first, again = (sorted(map(tuple, mixing.mix_sources(table(spark, docs)).drop("row").collect())) for _ in range(2))
    assert first == again and len(first) == len(docs)
    by_source: dict = {}
    for _, size, source_size, target, copies, taken in first:
        assert taken == size * copies and copies <= 3
        by_source.setdefault((source_size, target), []).append(taken)
    total = sum(s for s, _ in by_source)
    targets = sorted(t for _, t in by_source)
    assert targets == pytest.approx([total / 6, total / 3, total / 2])
    assert all(abs(sum(taken) - target) <= 25 for (_, target), taken in by_source.items())


def test_excess_over_the_cap_is_shared_again(spark):
    sizes = spark.createDataFrame([("0a", 10), ("0b", 10), ("0c", 100)], "_key string, size long")
    found = {r._key: r.target for r in mixing.source_targets(sizes, (8, 8, 4)).collect()}
    assert found == pytest.approx({"0a": 30, "0b": 30, "0c": 60})


def test_url_rules_and_parts(spark):
    rows = ["http://A.Example.NET/en/1?q#f", "https://x.net/de", "http://example.net?/en/", "http://a.org/fr/x", "ftp://casino-win.org/de/1",
            "http://fine.org/de/2", "no url", None, "http://notexample.net/en/"] + [f"http://{w}.site.org/p{i}" for i in range(20) for w in ("casino", "garden")]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(rows)], "page_id long, url string, host string")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[1] == ("x.net", "/de", "net/", "block")
    assert found[2][:3] == ("example.net", "", None) and found[3][2:] == ("org/fr/", "allow")
    assert found[4][2:] == (None, "block") and found[5][2:] == (None, "allow") and found[8][2:] == ("net/", "block")
    assert found[6] == found[7] == ("", "", None, "allow")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_toxicity_on_held_out_texts(spark):
    insults = ["zzrude", "zznasty", "zzvile", "zzmean"]
    docs = [(i, words(i, 60) + (f" {insults[i % 4]} {insults[(i // 4) % 4]}ish" if i % 5 == 0 else "")) for i in range(400)] + [(999, None), (998, "")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(999, None)], "doc_id long, toxic int")
    model = toxicity.fit_classifier(table(spark, docs), labels.filter("doc_id < 250"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, docs), model).collect()}
    wrong = [i for i in range(250, 400) if (scores[i] >= 0.3) != (i % 5 == 0)]
    assert len(wrong) <= 5 and scores[998] == scores[999] < 0.3
    assert toxicity.fit_classifier(table(spark, docs), labels.limit(0)) is None


def test_toxicity_trains_only_on_features_that_occur(spark):
    docs = [(i, words(i, 20) + (" zzrude" if i % 5 == 0 else "")) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int")
    seen = table(spark, docs).select(F.explode(toxicity.signs(F.col("text")))).distinct().count()
    model = toxicity.fit_classifier(table(spark, docs), labels)
    assert 0 < model.stages[-1].numFeatures <= seen
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, docs), model).collect()}
    assert min(scores[i] for i in range(0, 60, 5)) > max(scores[i] for i in range(60) if i % 5)


def test_language_model_counts_and_gain(spark):
    docs = [(i, " ".join(f"{'ab'[i % 2]}{random.Random(i * 100 + j).randrange(50)}" for j in range(80))) for i in range(200)] + [(500, None), (501, "Unseen")]
    texts = text_bytes(table(spark, docs))
    training = texts.filter("doc_id < 150")
    counts = language_model.count_words(training)
    model = language_model.fit_class_model(training, counts, n_classes=4)
    rows = {r.doc_id: r for r in language_model.score_texts(texts, model, counts).collect()}
    assert rows[500].n_tokens == 1 and (rows[501].n_tokens, rows[501].n_known) == (2, 1) and rows[3].train_tokens == 150 * 81
    assert all(rows[i].score > rows[i].base_score for i in range(150, 200))
    used = model.classes[:-1]
    assert len(set(used.tolist())) > 1


def test_seldom_words_get_classes_too(spark):
    draw = random.Random(8)
    docs = [(i, " ".join(f"{'ab'[j % 2]}{draw.randrange(1500)}" for j in range(200))) for i in range(300)]
    texts = text_bytes(table(spark, docs))
    model = language_model.fit_class_model(texts, language_model.count_words(texts), n_classes=2)
    found = {}
    for kind in "ab":
        hashes = language_model.tokens(" ".join(f"{kind}{i}" for i in range(1500)).encode())[:-1]
        found[kind] = model.classes[model.table.slots_of(model.table.find(hashes))]
    common = [np.bincount(found[kind], minlength=3) for kind in "ab"]
    assert common[0].argmax() != common[1].argmax() and min(c[:2].max() for c in common) > 1450


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = {"<unk>": 0, "<end>": 1, **{f"w{i}": i + 2 for i in range(3000)}}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="<unk>"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert json.loads(tokenizer.to_str())["model"]["type"] == "WordLevel"
    docs = [(i * 7 % 50, words(i, i * 9)) for i in range(50)] + [(60, None), (61, "")]
    index = token_files.write_token_files(table(spark, docs), str(tmp_path / "files"), tokenizer.to_str(), length=16)
    start = 0
    for (doc_id, text), row in zip(sorted(docs, key=lambda d: d[0]), sorted(token_files.read_token_digests(index).collect())):
        ids = tokenizer.encode(text or "").ids + [1]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_idle_workers_forget_the_words_of_token_files(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"<unk>": 0, "<end>": 1, "w1": 2}, unk_token="<unk>"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def encoders_held(frames):
        time.sleep(0.1)  # so that every idle worker gets a part
        for frame in frames:
            yield frame.assign(id=len(token_files._ENCODERS))

    def held() -> int:
        return spark.range(0, 32, 1, 32).mapInPandas(encoders_held, "id long").agg(F.sum("id")).first()[0]

    token_files.write_token_files(table(spark, [(i, "w1 w2") for i in range(50)]), str(tmp_path / "files"), tokenizer.to_str())
    until = time.monotonic() + 30
    while held() and time.monotonic() < until:
        time.sleep(0.5)
    assert held() == 0


def test_empty_tables(spark):
    empty = table(spark, [])
    assert relative_parsing.remove_repeated_passages(empty).count() == suffix_buckets.remove_repeated_strings(empty).count() == 0
    assert jaccard.group_similar(empty).count() == mixing.mix_sources(empty).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert toxicity.score_toxicity(empty, None).select(F.sum("score")).first()[0] is None
    counts = language_model.count_words(text_bytes(empty))
    assert language_model.score_texts(text_bytes(empty), language_model.fit_class_model(text_bytes(empty), counts), counts).count() == 0


def test_language_model_fit_takes_few_bytes_of_driver_memory_per_word(spark):
    texts = text_bytes(spark.createDataFrame([(1, "a b a b")], "doc_id long, text string"))
    words = 100_000
    counts = spark.range(words).select(F.xxhash64("id").alias("word"), (F.col("id") % 50 + 5).alias("count"))
    tracemalloc.start()
    model = language_model.fit_class_model(texts, counts, n_classes=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.table.words) == words and peak < 100 * words
