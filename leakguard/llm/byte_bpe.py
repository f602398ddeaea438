"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has one BPE encoding, and so one last token. That token is
stored for each prefix; the whole encoding is read off backwards from the end. A token can
be the last of a prefix only if BPE would not merge anything across the border to the token
before it, which is the stored last token of the prefix that it leaves. Appending bytes only
adds prefixes, and an edit changes none before it.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.batches import RecentCache, id_lists

#: How texts are split before each part is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker keeps, twice at most, and token pairs that it remembers.
CACHED_WORDS = 250_000
REMEMBERED = 400_000


def load_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file, in the order of their ids, which is the order of their merges."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tuple(tokens)


class PrefixEncoder:
    """Encodes byte strings with a vocabulary in the order of its merges."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.tokens = tokens
        self.ids = {t: i for i, t in enumerate(tokens)}
        self.longest = max(map(len, tokens))
        #: The two tokens that each token is merged from; a single byte stands for itself.
        self.halves = [(i, i) for i in range(len(tokens))]
        self.compatible: dict[int, bool] = {}
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut], i), self.ids.get(token[cut:], i)
                if left < i and right < i and self._apart(left, right, i):
                    self.halves[i] = (left, right)
                    break
        self.compatible.clear()
        # Finds the tokens that end at each byte, longest first. Latin-1 has a character for each byte.
        self.endings = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge with a rank below ``until`` joins the two tokens or parts of them.

        Goes back in time: of the two tokens at the border, the one merged last is taken apart,
        and the pair that then met must not have merged before that happened.
        """
        tokens, ids, halves = self.tokens, self.ids, self.halves
        while True:
            merged = ids.get(tokens[left] + tokens[right])
            if merged is not None and merged < until:
                return False
            a, b = halves[left], halves[right]
            # With equal ranks, the left one of two equal merges came first.
            if left > right and a[0] != left:
                until, left = left, a[1]
            elif b[0] != right:
                until, right = right + 1, b[0]
            elif a[0] != left:
                until, left = left, a[1]
            else:
                return True

    def follows(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they meet."""
        pair = left * len(self.tokens) + right
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            known = self.compatible[pair] = self._apart(left, right, len(self.tokens))
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Last tokens of all prefixes of ``data``, given those of its first ``len(last)`` ones.

        ``last[i]`` belongs to the prefix of i + 1 bytes. To encode a text near an edit anew,
        pass what was stored for the bytes before it.
        """
        known, kinds, done = self.compatible.get, len(self.tokens), len(last)
        for end, (token, size) in self.endings.iter(data.decode("latin-1"), max(0, done + 1 - self.longest)):
            if end != done:
                continue
            if end >= size:
                before = last[end - size]
                apart = known(before * kinds + token)
                if not (self.follows(before, token) if apart is None else apart):
                    continue
            last.append(token)
            done += 1
        return last

    def encode(self, data: bytes) -> list[int]:
        whole = self.ids.get(data)
        if whole is not None:
            return [whole]
        last = self.extend(data, [])
        found, end = [], len(data)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return found[::-1]


class TextEncoder:
    """Encodes texts part by part. Words are looked up where the one space between two starts a part."""

    #: Where it matters for a part which white space stands before a space.
    RUN = re.compile(r"\s ")

    def __init__(self, tokens: tuple[bytes, ...]):
        self.encoder = PrefixEncoder(tokens)
        self.split = regex.compile(PATTERN).findall
        self.parts = RecentCache(lambda part: array("i", self.encoder.encode(part.encode())).tobytes(), CACHED_WORDS // 2)
        self.after_space = RecentCache(lambda word: self._ids(" " + word), CACHED_WORDS)

    def _ids(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit numbers."""
        if self.RUN.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.after_space.__getitem__, words))


@lru_cache(maxsize=1)
def _text_encoder(tokens: tuple[bytes, ...]) -> TextEncoder:
    """One for each Python worker, which keeps what it has learnt from task to task."""
    return TextEncoder(tokens)


def encode_texts(docs: DataFrame, keep: list[str], tokens: tuple[bytes, ...], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of each whole text (none if null or empty).

    Texts are split by ``PATTERN`` and each part is encoded on its own; strings that look like
    special tokens are ordinary text. Every input row gives one row.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{text}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _text_encoder(tokens)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [encoder.encode(t.as_py() or "") for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["row"], id_lists(found)], ["row", "ids"])

    schema = f"row {row.schema['row'].dataType.simpleString()}, ids array<int>"
    return row.mapInArrow(encode, schema).select("row.*", "ids")


def decode_ids(encoded: DataFrame, keep: list[str], tokens: tuple[bytes, ...], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` and ``decoded``, the bytes that the token ids stand for (none for a null)."""
    row = encoded.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{ids}`").alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                own = part["ids"].fill_null([])
                flat, sizes = own.flatten().to_numpy().tolist(), own.value_lengths().to_pylist()
                bytes_of = iter(map(tokens.__getitem__, flat))
                found = [b"".join(islice(bytes_of, size)) for size in sizes]
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(found, pa.binary())], ["row", "decoded"])

    schema = f"row {row.schema['row'].dataType.simpleString()}, decoded binary"
    return row.mapInArrow(decode, schema).select("row.*", "decoded")


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes."""
    tokens = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    encoded = encode_texts(docs, ["doc_id"], tokens).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
    )
    return decode_ids(encoded, ["doc_id", "n_tokens", "ids_sha256"], tokens).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
