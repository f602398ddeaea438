"""Pack tokenised documents into training sequences of a fixed length with little padding.

The sum-of-squares rule packs online: for every fill level the packer knows how many
windows are filled that far, and each document goes into the level (or a new window) that
leaves the sum of the squared counts smallest, so that no level piles up windows that
nothing fits. Documents longer than a window are cut into whole windows and a rest. Each
task packs its own rows in one pass; nothing is shuffled.

Windows still open at the end of a task are joined and cut anew, which fills all but one.
The last one is cut into sequences of 1024, 512, ... tokens, lengths that need no padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.batches import RecentCache

#: Words, and parts of words, whose ids a Python worker keeps, twice at most.
CACHED_WORDS = 350_000
#: Rows returned at once.
ROWS = 2000
PIECES_SCHEMA = "start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    document: dict  # the document's kept columns
    start: int
    ids: bytes
    doc_tokens: int


class WordTokenizer:
    """Token ids of whole texts, exactly as the tokenizer gives them, with repeated words looked up.

    Works for tokenizers that drop white space, lower-case, and split by ``PARTS``. Texts of
    Latin letters, digits and signs need no more than that before the merges of each part, so
    each part is merged once. Texts with other characters go through the tokenizer whole.
    """

    PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
    #: Characters that Unicode normalisation leaves alone.
    PLAIN = regex.compile(r"[\n\x20-\x7E\u00A1-\u024F]*")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.split = regex.compile(self.PARTS).findall
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The printable character that stands for each byte of such texts in UTF-8.
        self.shown: dict[int, str] = {}
        for char in map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x250), 0x307]):
            self.shown |= zip(char.encode(), level.pre_tokenize_str(char)[0][0], strict=True)
        self.parts = RecentCache(self._part, CACHED_WORDS // 2)
        self.plain_words = RecentCache(self._plain_word, CACHED_WORDS)

    def _part(self, part: str) -> bytes:
        shown = part.encode().decode("latin-1").translate(self.shown)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def _plain_word(self, word: str) -> bytes:
        if word.isalpha():
            return self.parts[word]
        if word[:-1].isalpha() and word[-1] in ",.":
            return self.parts[word[:-1]] + self.parts[word[-1]]
        return b"".join(map(self.parts.__getitem__, self.split(word)))

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit numbers, in the little-endian order of all common machines."""
        if self.PLAIN.fullmatch(text):
            return b"".join(map(self.plain_words.__getitem__, text.lower().split()))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One for each Python worker, which keeps what it has looked up from task to task."""
    return WordTokenizer(definition)


class LevelPacker:
    """Windows by fill level: ``counts[h]`` are open with ``h`` tokens, their pieces in ``open[h]``."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def level_for(self, size: int) -> int:
        """The level to put ``size`` tokens on top of; 0 is a new window. Ties go to the fullest."""
        n = self.counts
        # What moving a window from level h to h + size adds to the sum of squares.
        change = 2 * (n[size:] - n[: self.window + 1 - size]) + 2
        change[-1] -= 1  # a full window is closed and counts no more
        change[0] = 2 * n[size] + 1  # a new window leaves no level
        usable = n[: len(change)] > 0
        usable[0] = True
        change = np.where(usable, change, np.iinfo(np.int64).max)
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece shorter than a window; returns the window's pieces if that fills it."""
        size = len(piece.ids) // 4
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.open[level + size].append(pieces)
        self.counts[level + size] += 1
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """Cut what is left into full windows, and the last one into powers of two."""
        left = [p for windows in reversed(self.open) for pieces in windows for p in pieces]
        total = sum(len(p.ids) // 4 for p in left)
        lengths = [self.window] * (total // self.window)
        lengths += [1 << b for b in reversed(range(self.window.bit_length())) if total % self.window >> b & 1]
        left.reverse()
        for length in lengths:
            sequence = []
            while length:
                piece = left.pop()
                take = min(length, len(piece.ids) // 4)
                sequence.append(piece._replace(ids=piece.ids[: 4 * take]))
                if 4 * take < len(piece.ids):
                    left.append(piece._replace(start=piece.start + take, ids=piece.ids[4 * take :]))
                length -= take
            yield sequence


def pack_sequences(
    docs: DataFrame, keep: list[str], tokenizer: str, text: str = "text", window: int = 2048, end_id: int = 1
) -> DataFrame:
    """Cut and pack the whole texts; ``tokenizer`` is the path of a ``tokenizers`` file.

    Returns a row per piece of a document: the columns ``keep``; ``start``, the document's
    tokens before the piece; ``ids``, its token ids as little-endian 32-bit numbers;
    ``doc_tokens``; ``sequence_id`` and ``offset``, where it lies. Each document ends with
    ``end_id``, so a null or empty text has that one token. Repeated rows are packed each.
    Sequences hold ``window`` tokens, but for the last ones of a task, whose lengths are
    powers of two.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{text}`").alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _word_tokenizer(definition), LevelPacker(window)
        next_id = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        kept_type = None

        def place(sequence: list[Piece]) -> None:
            nonlocal next_id
            offset = 0
            for p in sequence:
                out.append((p.document, p.start, p.ids, p.doc_tokens, next_id, offset))
                offset += len(p.ids) // 4
            next_id += 1

        def flush() -> pa.RecordBatch:
            rows, starts, ids, tokens, sequences, offsets = zip(*out, strict=True)
            out.clear()
            arrays = [pa.array(rows, kept_type), *(pa.array(x, t) for x, t in ((starts, pa.int64()), (ids, pa.binary()), (tokens, pa.int64()), (sequences, pa.int64()), (offsets, pa.int64())))]
            return pa.RecordBatch.from_arrays(arrays, ["row", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            kept_type = batch["row"].type
            for kept, content in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(content.as_py() or "") + end
                total, whole = len(ids) // 4, len(ids) // 4 // window * window
                for at in range(0, whole, window):
                    place([Piece(kept, at, ids[4 * at : 4 * (at + window)], total)])
                if whole < total and (full := packer.add(Piece(kept, whole, ids[4 * whole :], total))):
                    place(full)
                if len(out) >= ROWS:
                    yield flush()
        for sequence in packer.rest():
            place(sequence)
            if len(out) >= ROWS:
                yield flush()
        if out:
            yield flush()

    schema = f"row {row.schema['row'].dataType.simpleString()}, {PIECES_SCHEMA}"
    return row.mapInArrow(pack, schema).select("row.*", "start", "ids", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each piece of each document: where it lies, its token ids (little-endian 32-bit) and their checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_sequences(docs, ["doc_id"], os.path.join(folder, "word_bpe_49k.json")).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece went, with a checksum of its ids."""
    return packed_documents(spark, spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")).drop("ids")
