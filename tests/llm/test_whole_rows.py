"""Whole result rows of sharding, secret scans, quality counts and decontamination against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from marquee.llm import decontamination, quality, secret_scan, sharding

SPACE = r"[\x20\x09-\x0D]"
# Pieces of made-up text; the credentials among them are invented for the test.
PIECES = ["password", "PassWd", "api_key", "apikey", "token", "secret", "ſecret", "'", '"', ": ", "=", " = ", "abcdefgh", "AB/+_.=-9",
          "AKIA", "AKIAABCDEFGHIJKL", "0123456789abcdef", "\U0001F389", "é", " ", "\n", "\n\n", "\t", " ", "#", "*|", "<a>",
          "one two three ", "the same line\n", "word "]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("rows")), random.Random(3)
    texts = [None, "", " \n", "one two", "x" * 300_000, "one two three four\n" * 20_000]
    texts += ["".join(rng.choices(PIECES, k=rng.choice([3, 12, 40, 150]))) for _ in range(300)]
    rows = [(i, text, "en", f"s{i % 4}") for i, text in enumerate(texts)] + [(3, texts[3], "en", "s3")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(3, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, [(i, text or "") for i, text, _, _ in rows]


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def hashed(doc_id, shard=None):
    """The published 64-bit hash of an id, and of that hash together with a shard number."""
    key = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
    if shard is None:
        return key
    return xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42))


def test_shards(spark, corpus):
    folder, texts = corpus
    cost = lambda doc_id, shard: -math.log(((hashed(doc_id, shard) >> 11) + 0.5) * 2.0**-53)
    want = Counter()
    for doc_id, text in texts:
        data = text.encode()
        shard, grown = (min(range(n), key=lambda s: cost(doc_id, s)) for n in (7, 8))
        want[doc_id, len(data) + 16, zlib.crc32(data), "key", shard, grown] += 1
    rows = sharding.shard_documents(spark, folder, 7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32, r.law, r.shard, r.grown_shard) for r in rows) == want
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def secrets(text):
    """Base spans (start, order of the kind, kind, end)."""
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secrets(spark, corpus):
    folder, texts = corpus
    want = Counter()
    for doc_id, text in texts:
        found = secrets(text)
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        want[doc_id, *(sum(f[1] == k for f in found) for k in range(3)), hashlib.sha256(spans.encode()).hexdigest()] += 1
    rows = secret_scan.scan_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows) == want
    assert sum(r.n_assign for r in rows) > 20 and all(
        {f"{kind}:{start}:{end}" for start, _, kind, end in secrets(dict(texts)[r.doc_id])} <= set(r.spans.split(",")) for r in rows)


def test_quality(spark, corpus):
    folder, texts = corpus
    want = Counter()
    for doc_id, text in texts:
        words = [w for w in re.split(SPACE + "+", text) if w]
        lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
             repeated, failed, not failed] += 1  # one label proves no cutoff, so only the base rules reject
    assert Counter(map(tuple, quality.rate_documents(spark, folder).collect())) == want


@pytest.mark.parametrize("block_bytes", [2_000_000, 40])
def test_contaminated_passages_go(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination.item_blocks, "__defaults__", (block_bytes,))
    word = lambda i: f"w{i}"
    run = lambda a, b: " ".join(map(word, range(a, b)))
    items = spark.createDataFrame([("a", run(0, 40)), ("b", run(30, 60)), ("c", "short item"), ("d", None), (None, run(100, 120)), (None, "x")],
                                  "item_id string, text string")
    clean = run(1000, 2000)
    cases = [
        (None, None), ("", ""), (clean, clean),
        (f"{clean}\n({run(0, 60).upper()}!) énd", f"{clean}\n(!) énd"),  # both items as one run
        (f"{clean} {run(5, 25)}. {clean}", f"{clean} {run(5, 25)}. {clean}"),  # too short to matter in a long text
        (f"start {run(5, 25)}, end", "start , end"),
        ("A short  item, no more", "A , no more"),
    ]
    docs = spark.createDataFrame([(i, text, "kept") for i, (text, _) in enumerate(cases)], "doc_id long, text string, spans string")
    got = decontamination.cut_contaminated_passages(docs, items)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(i, text, "kept") for i, (_, text) in enumerate(cases)]
