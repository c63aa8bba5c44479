"""Repeated windows, repeated passages and near duplicates against brute-force versions."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from lakesteward.llm import components, substring_dedup, suffix_dedup
from lakesteward.llm.simhash import drop_near_duplicates, near_duplicates, plan_probes
from lakesteward.llm.substring_dedup import remove_repeated_windows
from lakesteward.llm.suffix_dedup import keep_one_copy, remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, starts string"


def made_up_rows():
    """Made-up texts: shared passages, a repetitive text, copies, odd white space, nulls."""
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(["of", "the", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, long = words(60), words(3000)
    texts = [words(30) + " " + passage + " " + words(rng.randrange(60)) for _ in range(12)]
    texts += [long, long[:9000], "again and " * 200, "", None, "\n \t", "x\x0by", passage, "é\u00a0ü " * 3, words(34), words(50)]
    rows = [(i, t, "en", "a", None, "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, texts[1], None, None, None, None, None)]


def repeated(texts, size):
    split = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    masks = []
    for w in split:
        mask = [False] * len(w)
        for i in range(len(w) - size + 1):
            if count[tuple(w[i:i + size])] > 1:
                mask[i:i + size] = [True] * size
        masks.append((w, mask))
    return masks


@pytest.mark.parametrize("group_size", [4000, 3])
def test_repeated_windows_match_brute_force(spark, monkeypatch, group_size):
    monkeypatch.setattr(substring_dedup, "GROUP_SIZE", group_size)  # 3: buckets of common passages are split
    rows = made_up_rows()
    got = remove_repeated_windows(spark.createDataFrame(rows, SCHEMA), 35).collect()
    expected = [(row[0], len(w), sum(m), b" ".join(x for x, gone in zip(w, m) if not gone).decode())
                for row, (w, m) in zip(rows, repeated([r[1] for r in rows], 35))]
    assert Counter(map(tuple, got)) == Counter(expected)


def test_passages_cover_every_long_repeat_and_one_copy_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.kept_text): r for r in remove_repeated_passages(docs, 50).collect()}
    by_id = {r.doc_id: r for r in got.values()}
    for row, (words, mask) in zip(rows, repeated([r[1] for r in rows], 50)):
        found = {i for p in by_id[row[0]].passages for i in range(p.start, p.end)}
        assert {i for i, gone in enumerate(mask) if gone} == found
    assert by_id[21].passages == by_id[22].passages == []  # nothing in them repeats
    kept = keep_one_copy(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), 50)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert not any(any(mask) for _, mask in repeated(texts, 50))
    assert sum(made_up_rows()[19][1] in t for t in texts) == 1


@pytest.mark.parametrize("partitions", [1, 40])
def test_words_around_an_earlier_quote_stay_once(spark, partitions):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows, passages = [], []
    for i in range(60):  # made-up texts: a quote of 30 to 49 words, then copies of the whole passage
        passage, size = words(100), rng.randrange(30, 50)
        at = rng.randrange(100 - size)
        passages.append(passage)
        for copy, part in enumerate([passage[at:at + size], *[passage] * (2 + i % 4)]):
            rows.append((10 * i + copy, " ".join(words(20) + part + words(20)), *made_up_rows()[0][2:]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        kept = [r.text for r in keep_one_copy(spark.createDataFrame(rows, SCHEMA), 50).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert {w for p in passages for w in p} <= {w for t in kept for w in t.split()}
    assert not any(any(mask) for _, mask in repeated(kept, 50))


@pytest.mark.parametrize("size", [30, 40, 49, 50])
def test_joined_quotes_are_no_passage(spark, size):
    rng = random.Random(size)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows = []
    for i in range(40):  # made-up texts: a third author joins quotes of two others, which overlap in half of the cases
        one, other, shared = words(120), words(120), 10 * (i % 2)
        other[60:60 + shared] = one[20 + size - shared:20 + size]
        joined = one[20:20 + size] + other[60 + shared:60 + size]
        rows += [(3 * i + n, " ".join(t), *made_up_rows()[0][2:]) for n, t in enumerate((one, other, words(9) + joined + words(9)))]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 50).collect()}
    for row, (_, mask) in zip(rows, repeated([r[1] for r in rows], 50)):
        assert {i for i, gone in enumerate(mask) if gone} == {i for p in got[row[0]].passages for i in range(p.start, p.end)}
        if not any(mask):
            assert got[row[0]].kept_text == row[1]


def test_earlier_matches_across_tasks_match_all_pairs():
    rng = random.Random(6)
    code = lambda: b"".join(rng.choice([b"aaaa", b"bbbb"]) for _ in range(rng.randrange(5, 9)))
    rows = [(i, 0, 100, 126, True, 1, rng.randrange(3), code(), None) for i in range(400)]
    rng.shuffle(rows)
    rows.sort(key=lambda r: r[5:8] + r[:3])
    run = lambda part: [r for b in suffix_dedup._extend([suffix_dedup._batch(part)]) for r in zip(*(c.to_pylist() for c in b.columns))]
    for size in (400, 37, 3):
        found = [r for i in range(0, 400, size) for r in run(rows[i:i + size])]
        found += run(sorted((r for r in found if r[5]), key=lambda r: r[5:8] + r[:3]))
        for row in rows:
            for spare in (True, False):
                others = [r for r in rows if r[6] == row[6] and (r[0] < row[0] if spare else r[0] != row[0])]
                most = max((suffix_dedup._shared(r[7], row[7]) for r in others), default=0)
                got = [r[3] - 126 for r in found if r[0] == row[0] and not r[5] and (r[4] or not spare)]
                assert max(got) == most


def simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    rows = made_up_rows()
    base = rows[12][1].split()
    for i in range(40):  # made-up near copies
        copy = list(base)
        for _ in range(i % 8):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((100 + i, " ".join(copy).upper() if i % 2 else " ".join(copy), *rows[0][2:]))
    prints = [simhash(r[1]) for r in rows]
    groups = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and groups[i] != groups[j]:
                groups = [groups[j] if g == groups[i] else g for g in groups]
    least = {g: min(r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None) for g in groups}
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates(docs).select("doc_id", F.hex("fingerprint"), "component_id").collect()
    assert Counter((a, int(b, 16), c) for a, b, c in got) == Counter(
        (r[0], p, least[g]) for r, p, g in zip(rows, prints, groups))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


@pytest.mark.parametrize("largest", [1, 1000])
def test_components_of_stars_and_paths(spark, monkeypatch, largest):
    monkeypatch.setattr(components, "LARGEST", largest)
    links = [(50, i) for i in range(300)] + [(i, i + 1) for i in range(1000, 1012)] + [(7, 400), (900, 900), (400, 7), (401, 400)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in [*range(1, 300), 400, 401]} | {i: 1000 for i in range(1001, 1013)}


def test_kept_documents_keep_columns_of_any_name(spark):
    rows = [(1, "a b c", 7, "x"), (2, "a b c", 8, None), (3, "something else entirely", 9, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _hash string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == [rows[0], rows[2]]


@pytest.mark.parametrize("n", [10, 10**9])
def test_probes_find_every_pair_within_the_distance(n):
    import numpy as np
    random_ = np.random.default_rng(1)
    sample = random_.integers(-2**63, 2**63 - 1, 500)
    probes = plan_probes(sample, n, 4)
    own = {(m, int(sample[0]) & m) for m, f in probes if f == 0}
    for _ in range(300):
        other = int(sample[0])
        for bit in random_.choice(63, 4, replace=False):
            other ^= 1 << int(bit)
        assert own & {(m, (other & m) ^ f) for m, f in probes}


@pytest.mark.parametrize("job", [remove_repeated_windows, remove_repeated_passages, keep_one_copy, near_duplicates, drop_near_duplicates])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
