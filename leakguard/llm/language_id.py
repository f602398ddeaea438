"""Language identification by prediction by partial matching (PPM) over bytes.

For each language a context tree holds how often each byte followed the up to three
bytes before it in labelled texts. A text's code length under a language is the sum,
over its bytes, of the bits that PPM spends on them: the longest known context predicts
the byte, or escapes to the next shorter one (escape method C, with the bytes already
ruled out excluded), down to a uniform choice. The statistics are frozen after training,
so each (context, byte) pair has one exact price and a text is scored by table look-ups.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.batches import texts

UNKNOWN = "und"
#: Labelled texts that each language is learnt from, give or take the luck of the draw. They are read whole.
SAMPLE_TEXTS = 1000
#: Three-byte contexts kept, the most frequent first; rarer ones fall back to two bytes.
LONG_CONTEXTS = 8192
#: Bytes scored at once, which bounds the memory of a task.
CHUNK = 1 << 21


@dataclass(frozen=True)
class PpmModel:
    """``price[state, symbol]`` has the bits of a byte for each language, after a context.

    ``pair`` numbers the two bytes before the last one, ``state`` the context that ends
    with the last one, and ``symbol`` the bytes seen in training (the others share one).
    """

    languages: tuple[str, ...]
    pair: np.ndarray
    state: np.ndarray
    symbol: np.ndarray
    price: np.ndarray

    def bits(self, documents: list[bytes]) -> np.ndarray:
        """Code length in bits of each document (rows) under each language (columns)."""
        total = np.zeros((len(documents), len(self.languages)))
        start = 0
        while start < len(documents):
            end, size = start, 0
            while end < len(documents) and (end == start or size + len(documents[end]) < CHUNK):
                size += len(documents[end])
                end += 1
            self._add(documents[start:end], total[start:end])
            start = end
        return total

    def _add(self, documents: list[bytes], total: np.ndarray) -> None:
        gap = b"\n\n\n"  # what every text starts after
        data = np.frombuffer(gap + gap.join(documents), np.uint8)
        sizes = np.array([len(d) for d in documents])
        begins = np.cumsum(sizes + len(gap)) - sizes
        pairs = self.pair[data[:-3].astype(np.int32) << 8 | data[1:-2]]
        states = self.state[pairs, data[2:-1]]
        flat = states.astype(np.int64) * self.price.shape[1] + self.symbol[data[3:]]
        prices = self.price.reshape(-1, len(self.languages))
        for i, (at, size) in enumerate(zip(begins - 3, sizes, strict=True)):
            # Long texts are summed in pieces, so that the looked-up prices stay small.
            for piece in range(at, at + size, CHUNK):
                total[i] += prices[flat[piece : min(piece + CHUNK, at + size)]].sum(axis=0, dtype=np.float64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), texts(batch["text"]), strict=True):
            data = np.frombuffer(b"\n\n\n" + text.lower(), np.uint8).astype(np.int64)
            grams, n = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


def _dense(keys: np.ndarray, n: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Counts of each next byte after each of the sorted ``contexts``; keys are context << 8 | byte."""
    at = np.searchsorted(contexts, keys >> 8)
    known = (at < len(contexts)) & (contexts[np.minimum(at, len(contexts) - 1)] == keys >> 8)
    out = np.zeros((len(contexts), 256))
    np.add.at(out, (at[known], keys[known] & 255), n[known])
    return out


def _prices(orders: list[np.ndarray]) -> np.ndarray:
    """PPM bits of each byte, given its counts after ever shorter contexts."""
    bits = np.zeros_like(orders[0])
    escaped = np.zeros((len(bits), 1))
    open_ = np.ones(bits.shape, bool)
    for counts in orders:
        counts = np.where(open_, counts, 0)
        seen = counts > 0
        kinds = seen.sum(axis=1, keepdims=True)
        total = np.maximum(counts.sum(axis=1, keepdims=True) + kinds, 1)
        with np.errstate(divide="ignore"):
            bits = np.where(seen, escaped - np.log2(counts / total), bits)
        open_ &= ~seen
        escaped = escaped - np.log2(np.where(kinds > 0, np.maximum(kinds, 1) / total, 1))
    left = np.maximum(open_.sum(axis=1, keepdims=True), 1)
    return np.where(open_, escaped + np.log2(left), bits)


def build_model(grams: dict[str, tuple[np.ndarray, np.ndarray]]) -> PpmModel:
    """Freeze the context trees. ``grams``: for each language, four-byte keys and their counts."""
    languages = tuple(sorted(grams))
    keys = np.concatenate([grams[x][0] for x in languages])
    n = np.concatenate([grams[x][1] for x in languages])
    twos = np.unique(keys >> 8 & 0xFFFF)
    threes, where = np.unique(keys >> 8, return_inverse=True)
    often = np.argsort(-np.bincount(where, n), kind="stable")[:LONG_CONTEXTS]
    threes = np.sort(threes[often])
    # Contexts are numbered: single bytes, then pairs, then triples.
    contexts = [np.arange(256), twos, threes]
    first = [0, 256, 256 + len(twos)]
    pair = np.tile(np.arange(256, dtype=np.int32), 256)  # an unknown pair counts as its last byte
    pair[twos] = first[1] + np.arange(len(twos))
    state = np.tile(np.arange(256, dtype=np.int32), (256 + len(twos), 1))
    state[twos >> 8, twos & 255] = first[1] + np.arange(len(twos))
    last_two = np.concatenate([np.arange(256), twos & 255])
    state[256:] = state[last_two[256:]]
    state[pair[threes >> 8], threes & 255] = first[2] + np.arange(len(threes))

    used = np.unique(keys & 255)
    symbol = np.full(256, len(used), np.int64)
    symbol[used] = np.arange(len(used))
    other = np.setdiff1d(np.arange(256), used)[:1]
    columns = np.concatenate([used, other if len(other) else used[:1]])
    price = np.empty((first[2] + len(threes), len(columns), len(languages)), np.float16)
    for j, language in enumerate(languages):
        keys, n = grams[language]
        zero = np.bincount(keys & 255, n, 256)[None, :]
        one, two, three = (_dense(keys & mask, n, c) for mask, c in zip((0xFFFF, 0xFFFFFF, 0xFFFFFFFF), contexts, strict=True))
        at_two = np.searchsorted(twos, threes & 0xFFFF)
        for begin, orders in (
            (first[0], [one, zero]),
            (first[1], [two, one[twos & 255], zero]),
            (first[2], [three, two[at_two], one[threes & 255], zero]),
        ):
            orders = [np.broadcast_to(o, orders[0].shape) for o in orders]
            price[begin : begin + len(orders[0]), :, j] = _prices(orders)[:, columns]
    return PpmModel(languages, pair, state, symbol, price)


def train(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang", sample: int = SAMPLE_TEXTS) -> PpmModel | None:
    """Learn from about ``sample`` whole texts of each language, drawn by a hash of ``key``.

    A language with no more texts than that is learnt from all of them.

    Rows without a text or a language are left out. Returns None if there is nothing to learn from.
    """
    rows = labelled.select(F.col(f"`{key}`").alias("key"), F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # One row per language: which share of its rows makes up the sample.
    shares = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 31)) < F.col("share") * (1 << 31)
    counted = (
        rows.join(F.broadcast(shares), "lang")
        .where(drawn)
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not counted.num_rows:
        return None
    langs = np.asarray(counted["lang"].to_pylist())
    grams, n = counted["gram"].to_numpy(), counted["n"].to_numpy()
    order = np.argsort(grams, kind="stable")
    langs, grams, n = langs[order], grams[order], n[order]
    return build_model({str(x): (grams[langs == x], n[langs == x]) for x in np.unique(langs)})


def identify_language(docs: DataFrame, model: PpmModel | None, keep: list[str], text: str = "text") -> DataFrame:
    """The language of each row's whole text; every input row gives one row.

    Returns the columns ``keep`` and ``lang_pred``, ``score`` (the winner's share of
    probability if all languages are equally likely beforehand) and ``bits_per_byte`` (the
    winner's code length). A text that is null or has no letter is ``und``, with score 0 and
    no code length; so are all texts without a model. Languages with equal code lengths are settled by the alphabet.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{text}`").alias("text"))
    schema = f"row {row.schema['row'].dataType.simpleString()}, lang_pred string, score double, bits_per_byte double"

    if model is None:
        nothing = (F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
        return row.select("row.*", *nothing)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch["text"].to_pylist()
            worded = np.array([bool(t) and any(map(str.isalpha, t)) for t in whole], bool)
            data = [t.lower() for t in texts(batch["text"])]
            bits = model.bits(data)
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            score = 1 / np.exp2(-np.minimum(bits - least[:, None], 1000)).sum(axis=1)
            rate = least / np.maximum([len(d) for d in data], 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    pa.array([model.languages[b] if w else UNKNOWN for b, w in zip(best, worded, strict=True)], pa.string()),
                    pa.array(np.where(worded, score, 0.0)),
                    pa.array(rate, mask=~worded),
                ],
                ["row", "lang_pred", "score", "bits_per_byte"],
            )

    return row.mapInArrow(predict, schema).select("row.*", "lang_pred", "score", "bits_per_byte")


def held_out(key: Column) -> Column:
    """True for the third of the rows that is kept out of training."""
    return F.crc32(key.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))), key="doc_id")
    return identify_language(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
