"""Token files, target-like sampling and tokenizer alignment, each against a plain computation."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakesteward.llm import alignment, target_sampling, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts with special tokens, odd white space, signs, repeats and nothing at all.
TEXTS = ["One fish, two FISH; red fish... it's blue!", "", None, "  a  b\n\nc\t<|endoftext|> d<|ENDOFTEXT|>, e", "<s> x </s> ▁ y",
         "café café İstanbul ΣΊΣΥΦΟΣ, 日本語 \U0001f600\U0001f600.", "red fish red fish " * 90, "x" * 3000,
         "12 34,5. \x1c\x00 A1B2, don'T 'sad", "One fish, two FISH; red fish... it's blue!", " ", "\n", "<0x41> | a;b,c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i % 17, t, "x", 0) for i, t in enumerate(TEXTS)] + [(None, "no id, red fish", None, None), (3, "again", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, weight string, score int")


def test_token_files_round_trip(spark, docs, scratch):
    tokenizer = Tokenizer.from_file(WORDS)
    files = token_files.write_sequences(docs.repartition(3), scratch, WORDS, end_id=1, length=8)
    rows = sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    expected, start = Counter(), 0
    tokens = {i: [] for i in {r.doc_id for r in rows}}
    for r in rows:
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        tokens[r.doc_id].append(ids)
        if r.doc_id != 3:  # two documents share this id
            expected[r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        start += len(ids)
    got = token_files.read_documents_back(spark, scratch)
    assert Counter(tuple(r) for r in got.filter("doc_id is null or doc_id != 3").collect()) == expected
    assert sorted(r.n_tokens for r in got.filter("doc_id = 3").collect()) == sorted(map(len, tokens[3]))

    stream = []
    for entry in files.orderBy("part").collect():
        file = token_files.open_sequences(f"{scratch}/{entry.file}")
        for number in range(-(-entry.n_tokens // 8)):
            ids, mask = token_files.sequence(file, number)
            assert len(ids) == len(mask) == 8 and not ids.flags.owndata
            stream += ids[mask == 1].tolist()
    assert len(stream) == start and stream[:len(tokens[None][0])] == tokens[None][0]


def test_token_files_of_long_documents_and_other_vocabularies(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{w}" for w in rng.integers(0, 9999, n))) for i, n in enumerate((5, 9000, 0, 700, 30000))]  # made up
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    token_files.write_sequences(frame, scratch, BYTES, end_id=0, length=16)
    tokenizer = Tokenizer.from_file(BYTES)
    for r in token_files.read_documents_back(spark, scratch).collect():
        ids = [*tokenizer.encode(rows[r.doc_id][1]).ids, 0]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_token_files_of_an_empty_table(spark, docs, scratch):
    assert token_files.write_sequences(docs.limit(0), scratch, WORDS, end_id=1).count() == 0
    assert token_files.read_documents_back(spark, scratch).count() == 0


@pytest.mark.parametrize("ngram, block", [(1, 1 << 23), (3, 40)])
def test_resampling(spark, docs, monkeypatch, ngram, block):
    monkeypatch.setattr(target_sampling, "BLOCK", block)
    target = spark.createDataFrame([(0, "red fish blue fish"), (1, None)], "item_id long, text string")
    buckets = 50

    def features(text):
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        runs = [" ".join(words[i:i + n]) for n in range(1, ngram + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    corpus, wanted = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in features(r.text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    expected = []
    for doc_id, n_words, found in rows:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        expected.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words >= 3])
    fit = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(fit[:len(fit) * 60 // 100])}
    got = target_sampling.resample(docs.repartition(3), target, 60, ngram, buckets, min_words=3)
    assert Counter(tuple(r) for r in got.collect()) == Counter((*r[:4], ranks.get(id(r))) for r in expected)
    assert target_sampling.resample(docs.limit(0), target, 60).count() == 0


def test_equal_hashes_do_not_join_different_words(monkeypatch):
    monkeypatch.setattr(target_sampling, "xxh64_intdigest", lambda word: len(word) % 3)
    words = [b"a", b"b", b"a", b"abcdefgh" * 9 + b"x", b"abcdefgh" * 9 + b"y", b"abcdefgh" * 9 + b"x", b"abcdefghi", b"abcdefghj", b"abcdefghi"] * 5
    known = target_sampling.Interned(words, 1000)
    assert len(known.used) == len(set(words)) == len(set(known.slots.tolist()))
    assert all(known.count[s] == words.count(w) and known.bucket[s] == zlib.crc32(w) % 1000 for s, w in zip(known.slots.tolist(), words))


def plain_alignment(rows):
    """Groups and links of each text, by loops over its tokens."""
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    for doc_id, text in rows:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            yield doc_id, 0, 0, [], ""
            continue
        ends = []
        for tokens in (a, b):
            at, found = 0, {}
            for i, t in tokens:
                at += len(t)
                found[at] = i
            ends.append(found)
        links, groups, last = [], [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            links.append((ends[0][end], ends[1][end]))
            groups.append("|".join(",".join(str(e[k]) for k in sorted(e) if last < k <= end) for e in ends))
            last = end
        yield doc_id, len(a), len(b), links, ";".join(groups)


@pytest.mark.parametrize("block", [4096, 8])
def test_alignment(spark, docs, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    monkeypatch.setattr(alignment, "PART", 50)
    monkeypatch.setattr(alignment, "CHUNK", 100)
    rows = [*plain_alignment((r.doc_id, r.text) for r in docs.collect())]
    assert sum(not r[3] for r in rows) == 3 and any("," in r[4] for r in rows)
    count, holders = Counter(link for r in rows for link in r[3]), Counter(link for r in rows for link in set(r[3]))
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    found = alignment.Alignment(docs.coalesce(1), BYTES, PIECES)
    got = Counter(tuple(r) for r in found.documents().collect())
    assert got == Counter((doc_id, n_a, n_b, len(links), len(links), sum(count[x] == best[x[1]] for x in links),
                           sum(count[x] for x in links), groups, hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                          for doc_id, n_a, n_b, links, groups in rows)
    pairs = {(r.a, r.b): (r.n_docs, r.n_links, r.best) for r in found.pairs().collect()}
    assert pairs == {x: (holders[x], n, n == best[x[1]]) for x, n in count.items()}
    empty = alignment.Alignment(docs.limit(0), BYTES, PIECES, keep_groups=False)
    assert empty.documents().count() == empty.pairs().count() == 0
