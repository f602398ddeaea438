"""Passages that repeat across documents, found through compact windows of their min-hashes.

A document is a row of five-word shingles. Under a hash function, the shingle with the smallest hash
stands for every passage that holds it and no smaller one. These passages are a compact window: a
first and a last shingle that they may reach. The windows are the nodes of a Cartesian tree over the
hashes. Only those wide enough for a passage of 50 words matter: about two for every 50 words.
Similar passages have most shingles in common, so under most functions they have the same smallest one.

Documents meet where their windows have the same signature: each is compared with the first document
that has it and with a typical one, whose words around there most others have too, never with all.
Two documents are worth a closer look if windows of enough functions
overlap in both, wide enough for one passage. Then all shingles of both are read, to find the longest
stretch in which their Jaccard similarity is high enough.

Where many documents share a phrase, the first one with it may match none of them. So those that
did not match meet once more, at the shingles just beyond the phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard.llm.batches import texts
from leakguard.session import ensure_checkpoint_dir

SHINGLE = 5
#: A passage has at least so many words.
LEAST_WORDS = 50
#: Shingles in such a passage.
LEAST = LEAST_WORDS - SHINGLE + 1
#: Hash functions, and how many of them must agree on a passage.
FUNCTIONS, ENOUGH = 5, 2
#: Document numbers that are sent to all tasks, at most; more are joined by a shuffle.
MOST_SENT = 1_000_000
#: A signature's low bits tell its function.
TAGS = 8
#: Shingles in the shortest phrase beyond which documents meet again, and how many to look at on each side.
PHRASE, EDGE = 12, 8
#: Words that a passage may have more or fewer than its source before the place looked at.
SHIFT = 12
#: Shingles in a row that must agree at both ends of a passage.
END_RUN = 2

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """A 64-bit hash of every five words in a row, lower-cased (A-Z)."""
    words = text.lower().split()
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = len(words) - SHINGLE + 1
    return sum(hashes[i : i + size] * odd for i, odd in enumerate(ODD))


def surroundings(found: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each shingle, a hash of all those within half a passage of it, in the same document."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((found ^ (found >> np.uint64(32))) * ODD[4])])
    here = np.arange(len(found))
    begins = np.maximum(here - LEAST // 2, np.searchsorted(owner, owner))
    ends = np.minimum(here + LEAST // 2, np.searchsorted(owner, owner, "right"))
    return sums[ends] - sums[begins]


def compact_windows(found: np.ndarray, owner: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of one hash function that are wide enough for a passage: signature, place, begin and end.

    ``found``: the shingles of some documents in a row; ``owner``: the document of each. The place is that
    of the smallest hash; ``begin`` and ``end`` are the first and last shingle that passages with it can reach.
    """
    if len(found) < LEAST:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    # The low bits tell where a hash stands, which is unambiguous within a passage of the least size.
    low = (1 << 20) - 1
    mixed = (found ^ (found >> np.uint64(29))) * (ODD[number % len(ODD)] + np.uint64(2 * number))
    hashes = (mixed ^ (mixed >> np.uint64(32))) * ODD[2]
    least = (hashes & ~np.uint64(low)) | (np.arange(len(found), dtype=np.uint64) & np.uint64(low))
    size = 1
    while size < LEAST:
        step = min(size, LEAST - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    starts = np.flatnonzero(owner[: len(least)] == owner[LEAST - 1 :])
    least = least[starts]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(least), 1), bool), least[1:] != least[:-1]]))
    begins = starts[new]
    ends = starts[np.concatenate([new[1:], [len(starts)]]) - 1] + LEAST - 1 if len(new) else begins
    places = begins + ((least[new].astype(np.int64) & low) - begins & low)
    keys = found[places] * ODD[3] & ~np.uint64(TAGS - 1) | np.uint64(number)
    return keys, places, begins, ends


#: Shingles that a window may reach to each side of its place, as far as it is noted.
MOST_REACH = (1 << 14) - 1


def packed(places: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Place, reach to the left and reach to the right as one number that sorts by place."""
    return places << 28 | np.minimum(places - begins, MOST_REACH) << 14 | np.minimum(ends - places, MOST_REACH)


def unpacked(spots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, begin and end."""
    places = spots >> 28
    return places, places - (spots >> 14 & MOST_REACH), places + (spots & MOST_REACH)


def in_order(spots: pa.StructArray) -> dict[str, np.ndarray]:
    """The spots where two documents met, by place: function, and place, begin and end in both."""
    one, other, tag = (spots.field(c).to_numpy() for c in ("spot", "source_spot", "tag"))
    order = np.lexsort((other, one))
    columns = {"tag": tag[order]}
    columns["at"], columns["begin"], columns["end"] = unpacked(one[order])
    columns["source_at"], columns["source_begin"], columns["source_end"] = unpacked(other[order])
    return columns


def agreeing(spots: dict[str, np.ndarray], i: int) -> bool:
    """Do windows of enough functions overlap with those of spot ``i`` in both documents, wide enough for a passage?"""
    at = spots["at"]
    near = slice(*np.searchsorted(at, (at[i] - 2 * LEAST_WORDS, at[i] + 2 * LEAST_WORDS)))
    wide = True
    for begin, end in (("begin", "end"), ("source_begin", "source_end")):
        overlap = np.minimum(spots[end][near], spots[end][i]) - np.maximum(spots[begin][near], spots[begin][i]) + 1
        wide &= overlap >= LEAST - SHIFT
    return len(set(spots["tag"][near][wide].tolist())) >= ENOUGH


def joined(spots: pa.StructArray) -> list[tuple[int, int]]:
    """Places in both documents where windows of enough functions overlap: two or more for a passage at each shift."""
    columns = in_order(spots)
    kept, last = [], {}
    for i, (at, source_at) in enumerate(zip(columns["at"].tolist(), columns["source_at"].tolist(), strict=True)):
        if at - last.get(source_at - at, -LEAST) >= LEAST // 4 and agreeing(columns, i):
            last[source_at - at] = at
            kept.append((at, source_at))
    return kept


def shared(own: np.ndarray, source: np.ndarray, shift: int, begin: int, end: int) -> np.ndarray:
    """For each of the own shingles from ``begin`` to ``end``, and each shift around ``shift``: does the source have it there?"""
    # Places outside the source hold a value that no shingle has.
    at = np.arange(begin, end)[:, None] + np.arange(shift - SHIFT, shift + SHIFT + 1)
    inside = (at >= 0) & (at < len(source))
    return np.where(inside, source[np.clip(at, 0, len(source) - 1)].astype(np.int32), -1) == own[begin:end, None]


def common_stretch(own: np.ndarray, source: np.ndarray, at: int, source_at: int, similarity: float) -> tuple[int, int, int, int, float] | None:
    """The longest stretch around ``at`` that is similar to the source around ``source_at``.

    Returns its first and last shingle, those of the source, and the similarity.
    """
    shift = source_at - at
    begin, end = max(0, -shift - SHIFT), min(len(own), len(source) - shift + SHIFT)
    # Places outside the source hold a value that no shingle has.
    padded = np.pad(source.astype(np.int32), 2 * SHIFT, constant_values=-1)
    first = begin + shift + SHIFT  # where the furthest shift to the left starts
    part = own[begin:end]
    same = np.zeros(len(part), bool)
    for i in range(2 * SHIFT + 1):
        same |= part == padded[first + i : first + i + len(part)]
    # Jaccard = m / (m + 2u) with m shingles in common and u only in either: count each u against m.
    sums = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - similarity, -2 * similarity))])
    here = at - begin
    lows = np.minimum.accumulate(sums[: here + 1])
    ends = np.arange(here + 1, len(sums))
    starts = np.searchsorted(-lows, -sums[ends] - 1e-9)
    lengths = np.where(starts <= here, ends - starts, -1)
    best = int(lengths.argmax())
    if lengths[best] <= 0:
        return None
    runs = np.convolve(same[starts[best] : ends[best]], np.ones(END_RUN, int), "valid") == END_RUN
    if not runs.any():
        return None
    low = int(starts[best] + runs.argmax())
    high = int(ends[best] - 1 - runs[::-1].argmax())
    common = int(same[low : high + 1].sum())
    alike = common / (2 * (high - low + 1) - common)
    if alike < similarity:
        return None
    # The source's ends: where its shingles agree with the least shift.
    ends_at = []
    for i in (begin + low, begin + high):
        shifts = np.flatnonzero(shared(own, source, shift, i, i + 1)[0]) - SHIFT
        ends_at.append(i + shift + int(shifts[np.abs(shifts).argmin()]))
    return begin + low, begin + high, *ends_at, alike


def phrase(own: np.ndarray, source: np.ndarray, at: int, source_at: int) -> tuple[int, int]:
    """The first shingle of the run around ``at`` that both texts have, and the one after its last; up to a passage to each side."""

    def run(a: np.ndarray, b: np.ndarray) -> int:
        size = min(len(a), len(b), LEAST_WORDS)
        same = a[:size] == b[:size]
        return size if same.all() else int(same.argmin())

    begin, source_begin = max(0, at - LEAST_WORDS), max(0, source_at - LEAST_WORDS)
    return at - run(own[begin:at][::-1], source[source_begin:source_at][::-1]), at + run(own[at:], source[source_at:])


def beyond(first: int, last: int, size: int) -> np.ndarray:
    """Places of the shingles just before and after a phrase; none if it is short."""
    if last - first < PHRASE:
        return np.zeros(0, np.int64)
    return np.concatenate([np.arange(max(0, first - EDGE), first), np.arange(last, min(last + EDGE, size - 1))])


def repeated_passages(docs: DataFrame, key: str, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Passages of 50 words or more that also stand, alike or nearly so, in an earlier document.

    Returns ``key``, ``start`` and ``words`` (the passage, in words from 0), ``source_id`` (a
    document with a smaller key that has it too), ``source_start`` (close to where) and
    ``similarity``. A near copy may have a few words less than 50 if the source has 50. A passage in many documents gives one row or few for each but the first.
    Null and short texts have none. Rows with the same key count as one document. ``key`` is a
    whole number; rows without one take no part.
    """
    return _passages(docs, key, text, similarity).drop("text_hash").withColumnRenamed("id", key)


def _passages(docs: DataFrame, key: str, text: str, similarity: float = 0.8) -> DataFrame:
    """As ``repeated_passages``, with ``text_hash`` to tell apart the texts of rows with the same ``id``."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    this = F.struct("id", "spot")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t) for t in texts(batch["text"])]
            sizes = np.array([len(f) for f in found], np.int64)
            # About a hundred thousand shingles at once, or one longer document.
            piece = np.cumsum(sizes) >> 17
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(found)]
            ids = batch["id"].to_numpy()
            for begin, end in zip(cuts, cuts[1:], strict=False):
                if sizes[begin:end].sum() < LEAST:
                    continue
                owner = np.repeat(np.arange(begin, end), sizes[begin:end])
                first = np.cumsum(sizes[begin:end]) - sizes[begin:end]
                together = np.concatenate(found[begin:end])
                around = (surroundings(together, owner) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for number in range(FUNCTIONS):
                    keys, places, begins, ends = compact_windows(together, owner, number)
                    own = owner[places]
                    before = first[own - begin]
                    spots = packed(places - before, begins - before, ends - before)
                    columns = (ids[own], around[places], keys.view(np.int64), spots)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "content", "key", "spot"])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [(shingles(t) >> np.uint64(48)).astype("<u2") for t in texts(batch["text"])]
            words = pa.array([len(s) + SHINGLE - 1 for s in short], pa.int32())
            columns = [batch["id"], batch["text_hash"], words, pa.array([s.tobytes() for s in short], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "words", "shingles"])

    def overlapping(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of documents whose windows overlap somewhere, and the places."""
        for batch in batches:
            places = [joined(spots.values) for spots in batch["spots"]]
            some = pa.array([bool(p) for p in places], pa.bool_())
            lists = [pa.array([[p[side] for p in own] for own in places if own], pa.list_(pa.int32())) for side in (0, 1)]
            ids = batch.select(["id", "source_id"]).filter(some)
            yield pa.RecordBatch.from_arrays([*ids.columns, *lists], ["id", "source_id", "at", "source_at"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            again: list[tuple] = []
            for at in range(batch.num_rows):
                own_id, source_id, text_hash, *stored = (batch[c][at].as_py() for c in ("id", "source_id", "text_hash", "shingles", "source_shingles"))
                own, source = (np.frombuffer(x, "<u2") for x in stored)
                passages, places = compared(own, source, batch["at"][at].as_py(), batch["source_at"][at].as_py(), similarity)
                found += [(own_id, *p, source_id, text_hash) for p in passages]
                # Both texts need the same first partner to meet again, so chance meetings are rare.
                pair = own[places].astype(np.uint64) << np.uint64(16) | own[places + 1]
                keys = (pair * ODD[0]) ^ (np.array([source_id]).view(np.uint64) * ODD[1])
                again += [(own_id, k, p) for k, p in zip(keys.view(np.int64).tolist(), places.tolist(), strict=True)]
            columns = [list(c) for c in zip(*found, strict=True)] or [[]] * 7
            own_id, key, place = [list(c) for c in zip(*again, strict=True)] or [[]] * 3
            more = len(again)
            ids, start, words, source_start, alike, source_id, text_hash = columns
            none = [None] * more
            arrays = [
                pa.array(ids + own_id, pa.int64()),
                pa.array(start + place, pa.int32()),
                pa.array(words + none, pa.int32()),
                pa.array(source_id + none, pa.int64()),
                pa.array(source_start + none, pa.int32()),
                pa.array(alike + none, pa.float64()),
                pa.array(text_hash + none, pa.int64()),
                pa.array([None] * len(found) + key, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "start", "words", "source_id", "source_start", "similarity", "text_hash", "key"])

    def met(windows: DataFrame) -> DataFrame:
        """Pairs of documents that share signatures, with all such spots: each beside the first and the typical one."""
        group = Window.partitionBy("key")
        crowded = windows.withColumn("last", F.max("id").over(group)).withColumn("first", F.min(this).over(group)).where("last > first.id")
        alike = crowded.withColumn("alike", F.count(F.lit(1)).over(Window.partitionBy("key", "content")))
        alike = alike.withColumn("typical", F.first(F.when(F.col("alike") > 1, this)).over(group.orderBy(F.desc("alike"), "id", "spot")))
        partners = alike.select("key", this.alias("one"), F.explode(F.array_distinct(F.array("first", "typical"))).alias("other")).where("one.id != other.id")
        later, earlier = F.greatest("one", "other"), F.least("one", "other")
        tag = F.pmod("key", F.lit(TAGS)).cast("byte")
        pairs = partners.select(tag.alias("tag"), later.alias("later"), earlier.alias("earlier"))
        spot = F.struct("later.spot", F.col("earlier.spot").alias("source_spot"), "tag")
        return (
            pairs.groupBy(F.col("later.id").alias("id"), F.col("earlier.id").alias("source_id"))
            .agg(F.collect_set(spot).alias("spots"))
            .where(F.size(F.array_distinct("spots.tag")) >= ENOUGH)
            .mapInArrow(overlapping, "id long, source_id long, at array<int>, source_at array<int>")
            .checkpoint()
        )

    def passages_of(pairs: DataFrame) -> DataFrame:
        sources = short.select(F.col("id").alias("source_id"), F.col("shingles").alias("source_shingles"))
        both = pairs.join(short, "id").join(copies, ["id", "text_hash"], "left_anti").join(sources, "source_id")
        return both.mapInArrow(
            compare, "id long, start int, words int, source_id long, source_start int, similarity double, text_hash long, key long"
        ).checkpoint()

    pairs = met(rows.mapInArrow(sign, "id long, content int, key long, spot long"))
    needed = pairs.select("id").union(pairs.select("source_id")).distinct().checkpoint()
    if needed.count() <= MOST_SENT:
        needed = F.broadcast(needed)
    # Sixteen bits of each shingle are enough where many in a row must agree.
    short = rows.withColumn("text_hash", F.xxhash64("text")).mapInArrow(shorten, "id long, text_hash long, words int, shingles binary")
    short = short.join(needed, "id", "left_semi").checkpoint()
    # Whole copies of an earlier partner need no comparison.
    hashes = short.select(F.col("id").alias("source_id"), F.col("text_hash").alias("source_hash"))
    same = pairs.select("id", "source_id").join(short.select("id", "text_hash", "words"), "id").join(hashes, "source_id").where("text_hash = source_hash")
    copies = same.groupBy("id", "text_hash", "words").agg(F.min("source_id").alias("source_id")).checkpoint()

    once = passages_of(pairs)
    found = once.where("key is null").drop("key")
    done = found.select(F.col("id").alias("done_id"), F.col("start").alias("from"), (F.col("start") + F.col("words")).alias("to"))
    again = once.where("key is not null").join(done, F.expr("id = done_id and start >= from and start < to"), "left_anti").distinct()
    reach = LEAST_WORDS + SHIFT
    spot = F.shiftleft(F.col("start").cast("long"), 28) + (reach << 14) + reach
    twice = passages_of(met(again.select("id", F.lit(0).alias("content"), "key", spot.alias("spot")))).where("key is null").drop("key")
    whole = copies.select("id", F.lit(0), "words", "source_id", F.lit(0), F.lit(1.0), "text_hash")
    one = F.min(F.struct("source_id", "source_start", "similarity")).alias("one")
    return found.union(twice).union(whole).groupBy("id", "start", "words", "text_hash").agg(one).select("id", "start", "words", "one.*", "text_hash")


def compared(own: np.ndarray, source: np.ndarray, spots: list[int], source_spots: list[int], similarity: float) -> tuple[list[tuple], np.ndarray]:
    """The passages that a document shares with a source around the spots where they met.

    Each is its first shingle, its words, its first shingle in the source and the similarity. Also
    returns places just beyond phrases that both have, but that are part of no such passage.
    """
    passages, places, covered = [], [np.zeros(0, np.int64)], -1
    looked_at: dict[int, int] = {}
    for at, source_at in zip(spots, source_spots, strict=True):
        # Another row with the same key may have other words there.
        if at <= covered or at >= len(own) or source_at >= len(source) or own[at] != source[source_at]:
            continue
        # All spots of a phrase lie in the same stretch.
        if at < looked_at.get(source_at - at, 0):
            continue
        stretch = common_stretch(own, source, at, source_at, similarity)
        if stretch and max(stretch[1] - stretch[0], stretch[3] - stretch[2]) + SHINGLE >= LEAST_WORDS:
            first, covered, source_start, _, alike = stretch
            passages.append((first, covered - first + SHINGLE, source_start, alike))
        else:
            first, last = phrase(own, source, at, source_at)
            looked_at[source_at - at] = last
            places.append(beyond(first, last, len(own)))
    return passages, np.unique(np.concatenate(places))


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of each span (first word, number of words), other characters as they are."""
    out, done = [], 0
    words = [m.span() for m in WORD.finditer(text)]
    for start, size in sorted(spans):
        begin, end = words[start][0], words[min(start + size, len(words)) - 1][1]
        if end > done:
            out.append(text[done : max(begin, done)])
            done = end
    return b"".join(out) + text[done:]


def cut_repeats(docs: DataFrame, key: str, text: str = "text", chars: str = "n_chars") -> DataFrame:
    """The documents without the passages that an earlier document has too, with all their columns.

    The first document with a passage keeps it. Documents that lose a passage and have no word left
    are dropped; others stay as they are. ``chars``, if there is such a column, is counted anew for
    texts that were cut. Rows without a key stay whole; rows that share one are each cut by their own text.
    """
    spans = (
        _passages(docs, key, text)
        .groupBy(F.col("id").alias("cut_id"), F.col("text_hash").alias("cut_hash"))
        .agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    )
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    own_text = (F.col(f"row.`{key}`") == F.col("cut_id")) & (F.xxhash64(f"row.`{text}`") == F.col("cut_hash"))
    joined = docs.select(row).join(spans, own_text, "left").select("row", "spans", F.col(f"row.`{text}`").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"].to_pylist()
            left = [
                without_spans(t, [(s["start"], s["words"]) for s in own]).decode() if own else None
                for t, own in zip(texts(batch["text"]), spans, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(left, pa.string())], ["row", "left"])

    found = joined.mapInArrow(cut, f"row {joined.schema['row'].dataType.simpleString()}, left string")
    changed = {text: F.coalesce("left", f"row.`{text}`"), chars: F.coalesce(F.length("left").cast(docs.schema[chars].dataType), f"row.`{chars}`") if chars in docs.columns else None}
    return found.where(F.col("left").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]")).select(
        *(changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns)
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All repeated passages of the documents, each with an earlier document that has it."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return repeated_passages(docs, "doc_id")
