"""Packing, quality rules, mixing, fingerprints, chats, toxicity and URL filters."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesteward.llm import chat, fingerprints, mixing, packing, quality, toxicity, url_filters
from lakesteward.llm.text import word_hashes
from tests.conftest import data
from tests.llm.test_dedup import SCHEMA, made_up_rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_round_trip_and_mixture(spark):
    rows = [(i, r[1], "en", None if i % 7 == 0 else f"s{i % 3}", *r[4:]) for i, r in enumerate(made_up_rows())]
    rows.append((99, "<|endoftext|> it's   12\n\n ok \u2009 " + " " * 5000, *rows[0][2:]))
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(3), VOCABULARY, 64).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.length, r.ids_crc32, r.doc_tokens) == (len(ids), zlib.crc32(r.ids), len(expected[r.doc_id]))
        docs[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, pieces in docs.items():
        assert sum((ids for _, ids in sorted(pieces)), []) == expected[doc]
    assert docs.keys() == expected.keys() and sorted(sequences) == list(range(len(sequences)))
    for number, pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 64 or number == len(sequences) - 1


def test_named_sources_keep_their_share_beyond_the_largest(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 1)
    sizes = {"a": 900, "b": 400, "c": 200, "d": 300}  # made-up texts
    rows = [(i, "x " * n, "en", s, None, None, None) for i, (s, n) in enumerate(sizes.items())]
    got = packing.pack(spark.createDataFrame(rows, SCHEMA), VOCABULARY, 64, {"a": 1, "c": 1})
    first = {r.doc_id: r.n for r in got.filter("sequence_id < 2").groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert (first[0], first[2], first.get(1, 0) + first.get(3, 0)) == (32, 32, 64)


def test_schedule_is_deficit_round_robin():
    tokens, shares = {"a": 1000, "b": 300, "c": 77}, {"a": 0.5, "b": 0.3, "c": 0.2}
    schedule = packing.Schedule(tokens, shares, 10)
    places = {int(p): name for name, n in tokens.items() for p in schedule.place(name, np.arange(n // 10))}
    served, left = Counter(), {name: n // 10 for name, n in tokens.items()}
    for turn in range(sum(left.values())):
        due = min((name for name in tokens if served[name] < left[name]), key=lambda n: ((served[n] + 0.5) / shares[n], n))
        served[due] += 1
        assert places[10 * turn] == due


def test_quality_counts_and_verdicts(spark):
    rows = made_up_rows() + [(50, "a | b # c\nline one\n\nline one\n \n \nline one", *made_up_rows()[0][2:])]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(0,), (None,)], "doc_id long")).collect()
    expected = Counter()
    for r in rows:
        text, lines = r[1] or "", [x for x in (r[1] or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        again = len({j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)})
        expected[(r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                  again, len(words) < 20 or 100 * again > 30 * len(words))] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in got) == expected
    assert not any(r.kept for r in got if r.base_failed)


def test_quality_tells_marked_documents_apart(spark):
    docs, labels = (spark.read.parquet(data("sf0.01") + f"/{t}.parquet") for t in ("documents", "labels"))
    trusted = labels.filter("quality = 1 and doc_id % 2 = 0")
    kept = {r.doc_id for r in quality.drop_rejected(docs, trusted).select("doc_id").collect()}
    held_out = labels.filter("doc_id % 2 = 1").collect()
    share = lambda q: np.mean([r.doc_id in kept for r in held_out if r.quality == q])
    assert share(1) > 0.93 and share(0) < 0.2


def test_raking_meets_targets(spark):
    table = np.random.default_rng(2).uniform(1, 9, (4, 3, 2))
    targets = [np.array(t) for t in ([0.1, 0.2, 0.3, 0.4], [0.5, 0.3, 0.2], [0.6, 0.4])]
    raked = mixing.rake(table, targets)
    for axis, target in enumerate(targets):
        assert np.allclose(raked.sum(tuple(i for i in range(3) if i != axis)), target)
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    got = mixing.sampling_chances(docs, {"lang": {"en": 0.5}}, thin=True)
    assert got.count() == docs.count() and got.filter("chance < 0 or chance > 1 or sampled is null").count() == 0
    assert mixing.sampling_chances(docs.limit(0)).count() == 0


def test_topics_are_fitted_on_all_documents(spark):
    rng = np.random.default_rng(8)
    rows = [(" ".join(f"w{w}" for w in rng.integers(0, 60, 30) + 50 * (i % 9)),) for i in range(5000)]  # made up
    docs = spark.createDataFrame(rows, "text string")
    points = mixing._vectors(np.array([mixing._counts(word_hashes(r.text.encode())) for r in docs.orderBy(F.xxhash64("text")).collect()]))
    centres = points[:mixing.TOPICS]
    for _ in range(20):
        near = (points @ centres.T).argmax(1)
        centres = np.array([points[near == i].sum(0) for i in range(len(centres))])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    assert np.allclose(mixing.fit_topics(docs), centres, atol=1e-3)
    assert len(mixing.fit_topics(docs.limit(3).union(docs.limit(3)))) == 3


@pytest.mark.parametrize("share", [0.5, 0.9])
def test_named_targets_are_met(spark, share):
    # Made-up texts: source a has a sixth of all words.
    rows = [(i, " ".join(f"w{i * j % 89}" for j in range(40)), "en", "a" if i % 6 == 0 else "b", None, None, None) for i in range(3000)]
    present = {a: {"none": 0.0} for a in ("lang", "topic")}
    got = mixing.sampling_chances(spark.createDataFrame(rows, SCHEMA), {"source": {"a": share, "b": 1 - share}} | {"lang": present["lang"]})
    shares = {r.source: r for r in mixing.mixture_shares(got, "source").collect()}
    assert shares["a"].present == pytest.approx(1 / 6, rel=1e-6) and shares["a"].expected == pytest.approx(share, abs=1e-4)
    assert shares["a"].sampled == pytest.approx(share, abs=0.06) and got.agg(F.max("chance")).first()[0] == pytest.approx(1)


def test_nothing_is_thinned_where_shares_are_met(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    present = {a: {"none": 0.0} for a in mixing.ATTRIBUTES}  # all others keep their present shares
    assert mixing.sampling_chances(docs, present).filter("not sampled or chance < 1").count() == 0


def test_every_source_has_its_own_target(spark):
    # Made-up texts: 300 sources, of which the last has the fewest words.
    rows = [(i, " ".join(f"w{i * j % 97}" for j in range(20 if i == 299 else 40)), "en", f"s{i}", None, None, None) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.sampling_chances(docs, {"source": {"s299": 0.01}}, fraction=0.1).collect()
    kept = {r.source: r.n_words * r.chance for r in got}
    assert sum(kept.values()) == pytest.approx(0.1 * sum(r.n_words for r in got), rel=1e-3)
    assert kept["s299"] / sum(kept.values()) == pytest.approx(0.01, rel=1e-3)


def test_likeness_is_the_share_of_common_paragraphs(spark):
    texts = [r[1] for r in made_up_rows()]
    lines = [f"line {i}\n" for i in range(3000)]  # made up
    texts += ["".join(lines), "".join(lines[:1500]), "".join(lines[:2999])]
    versions = spark.createDataFrame([(i, t, texts[i - 1]) for i, t in enumerate(texts)], "n int, one string, other string")
    digests = versions.select("n", *(fingerprints.paragraph_digests(F.col(c)).alias(c) for c in ("one", "other")))
    sets = {r.n: (set(r.one), set(r.other)) for r in digests.collect()}
    got = fingerprints.compare_versions(digests, "one", ["other"]).collect()
    assert len(got) == len(texts)
    for r in got:
        a, b = sets[r.n]
        assert r.other_likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert (r.one == r.other) or a != b


def test_likeness_follows_from_two_fingerprints(spark):
    lists = {0: ([*range(500)], [*range(20, 510)]), 1: ([1], [1]), 2: ([], []), 3: ([*range(40)], []), 4: ([5], [*range(3000)])}
    rows = [(k, *v) for k, v in lists.items()]
    made = fingerprints.fingerprints(spark.createDataFrame(rows, "k int, one array<long>, other array<long>"), "k", ["one", "other"])
    strings = {r.k: (r.one, r.other) for r in made.collect()}
    assert {k for k in lists if k in strings} == {0, 1, 3, 4}  # nothing to compare in 2
    got = {r.k: (r.found, r.left > 0) for r in fingerprints.differences(
        spark.createDataFrame([(k, *v) for k, v in strings.items()], "k int, one string, other string"), ["k"]).collect()}
    assert got[0] == (30, False) and 1 not in got and got[3] == (40, False)
    assert got[4][1]  # far too many differences for the smaller table


def test_chats_keep_the_longest_snapshot(spark):
    # Made-up chat turns: conversations 1, 2 and 4 are snapshots or copies of 3.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|>")]
    rows = [(c, t, *talk[t], "x") for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for t in range(n)]
    rows += [rows[0], (5, 0, "user", "hi", "x"), (5, 1, "assistant", "bye", "x"), (None, None, None, "alone", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")
    got = {r.conv_id: r for r in chat.render_conversations(turns).collect()}
    assert {c: (r.n_turns, r.copies) for c, r in got.items()} == {3: (4, 2), 5: (2, 1), None: (1, 1)}
    assert got[3].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                           "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n")
    assert chat.render_conversations(turns.limit(0)).count() == 0


def test_chats_match_comparing_all_conversations(spark):
    rng = np.random.default_rng(8)
    # Made-up chat turns from few words, so that many conversations begin alike.
    logs = {c: [(("user", "assistant")[t % 2], str(rng.choice(["hi", "ok", ""], p=[0.6, 0.3, 0.1]))) for t in range(rng.integers(1, 7))]
            for c in range(200)}
    rows = [(c, t, *turn) for c, turns in logs.items() for t, turn in enumerate(turns)]
    got = chat.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5))
    kept = {}
    for c, turns in logs.items():
        if not any(len(other) > len(turns) and other[:len(turns)] == turns for other in logs.values()):
            kept.setdefault(tuple(turns), []).append(c)
    assert sorted(map(tuple, got.collect())) == sorted(
        (same[0], len(turns), len(same), "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns))
        for turns, same in kept.items())


def test_toxicity_on_held_out_and_misspelt_texts(spark):
    docs, labels = (spark.read.parquet(data("sf0.1") + f"/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.filter("doc_id % 3 != 0"))
    scored = toxicity.score(docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([r.score >= 0.7 for r in scored if r.toxic == 1]) > 0.8
    assert np.mean([r.score >= 0.7 for r in scored if r.toxic == 0]) < 0.02
    odd = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert toxicity.score(odd, model).filter("score between 0 and 1").count() == odd.count()
    assert toxicity.fit(docs, labels.limit(0))[0].sum() == 0


def test_url_rules(spark):
    urls = {"https://A.Example.NET/en/x?q=/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/de/": ("example.net", "/de/", "net/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "http://x.org/fr/1#a": ("x.org", "/fr/1", "org/fr/", "allow"), "ftp://x.example.com/de/?": ("x.example.com", "/de/", "example.com/de/", "block"),
            "http://example.net?x": ("example.net", "", None, "allow"), "http://www.cheap-pills.example.com/": ("www.cheap-pills.example.com", "/", None, "block"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow")}
    rows = [(i % 10, u, "x") for i, u in enumerate([*urls, *urls])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = Counter(tuple(r)[:5] for r in url_filters.judge_urls(pages).collect())
    assert got == Counter((i, *urls[u]) for i, u, _ in rows)
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_url_rules_match_trying_every_rule(spark):
    rng = np.random.default_rng(5)
    # Made-up rules: two need no token, and two share a name.
    rules = [*url_filters.SITES, *url_filters.TOPICS, url_filters.Rule("digits", "block", r"\d{4}", (), 1),
             url_filters.Rule("deep", "allow", r"/b/.*/", ("b",), 3), url_filters.Rule("deep", "block", r"--", (), 2)]
    parts = ["example", ".net", ".org", "/fr/", "/de/", "en/", "b", "/", "-", "--", "12", "34", "ads.", ".com", "Pills-", "?", "#"]
    urls = ["http://" + "".join(rng.choice(parts, rng.integers(1, 9))) for _ in range(600)]
    urls += urls[:1] * 300
    got = {r.page_id: r for r in url_filters.judge_urls(
        spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), rules).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        place = got[i].host + got[i].path
        assert place.lower() == re.split(r"[?#]", url[7:])[0].lower()
        fits = [r for r in rules if re.search(r.pattern, place)]
        best = min(fits, key=lambda r: (not r.site, -r.weight, r.name), default=None)
        assert (got[i].matched, got[i].verdict) == ((best.name, best.verdict) if best else (None, "allow"))
