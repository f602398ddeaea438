"""Token encoders, packing and fingerprints against plain versions."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from leakguard.llm import byte_bpe, packing, simhash

# Made up for the tests: spaces of all kinds, signs, other scripts, a special token's name.
ODD_TEXTS = [
    None, "", " ", "a\n ", "a   b\n \nc  ", "a\n b \nd e", "don't  it's", "x" * 3000, "<|endoftext|> ok",
    "İstanbul ŉ't ½ ǆ", "日本語 é̂ \U0001f642", "one two three", "one two three",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD_TEXTS + ["".join(rng.choice("aBc. \n\t'1é") for _ in range(rng.randrange(60))) for _ in range(300)]


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_byte_bpe_equals_tiktoken_and_round_trips(table, texts):
    tokens = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = byte_bpe.encode_texts(table, ["doc_id"], tokens)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = byte_bpe.decode_ids(encoded, ["doc_id"], tokens).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


def test_stored_prefixes_serve_appends_and_edits():
    tokens = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = byte_bpe.PrefixEncoder(tokens)
    stored = encoder.extend(b"internationally", [])
    assert encoder.extend(b"internationalised", stored[:13]) == encoder.extend(b"internationalised", [])


def test_packing_keeps_every_token_once(table, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    pieces = packing.pack_sequences(table.repartition(3), ["doc_id"], path, window=64).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert set(own["doc_tokens"]) == {len(ids)}
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        sizes = sequence["ids"].map(len) // 4
        assert (sequence["offset"] == sizes.cumsum() - sizes).all()
        assert sizes.sum() in {1, 2, 4, 8, 16, 32, 64}


def test_piece_goes_where_squares_grow_least():
    packer, rng = packing.LevelPacker(16), random.Random(1)
    for _ in range(300):
        size = rng.randrange(1, 16)
        before = packer.counts.copy()
        costs = {}
        for level in [0, *np.flatnonzero(before[1:]) + 1]:
            if level + size <= 16:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                costs[level] = int((after**2).sum())
        assert costs[packer.level_for(size)] == min(costs.values())
        packer.add(packing.Piece({}, 0, bytes(4 * size), size))


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(table, texts):
    found = {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in simhash.fingerprints(table, ["doc_id"]).collect()}
    assert found == {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}


def test_close_pairs_equal_all_pairs_compared(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values):
        values.add(v ^ 1 << rng.randrange(64))
        values.add(v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 2}
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    assert {tuple(r) for r in simhash.close_pairs(distinct).collect()} == want


def test_near_duplicate_groups(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(7, base), (3, base), (9, base + " end"), (4, "something else entirely"), (5, None), (6, "  ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs, "doc_id").collect()}
    assert groups == {7: 3, 3: 3, 9: 3, 4: 4, 5: 5, 6: 5}
    assert simhash.near_duplicates(docs.limit(0), "doc_id").isEmpty()


def test_empty_tables(table):
    none = table.limit(0)
    tokens = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert byte_bpe.encode_texts(none, ["doc_id"], tokens).isEmpty()
    assert packing.packed_documents(none.sparkSession, none).isEmpty()


def test_checksum_is_that_of_the_ids(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    row = packing.packed_documents(spark, docs).first()
    assert (row["length"], row["ids_crc32"]) == (1, zlib.crc32((1).to_bytes(4, "little")))
