"""Lines and longer passages that repeat across a corpus.

Lines are found by grouping their digests. A passage may start and end anywhere,
also across lines. To find it, few n-grams of each text are chosen by their
content alone, so that equal passages have equal choices. The windows of words
around each choice form a block, and blocks are compared as a whole. Only where
different blocks surround the same n-gram are single windows compared, once for
each kind of block. Windows that follow one another in both places form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.hashing import LOWER, combine, hash_spans, join_texts, mix, word_bounds
from tickerlake.llm.storage import scratch, stored

#: Passages of at least so many words are found wherever they start.
PASSAGE = 50
#: Words of the n-grams that are chosen to find them; every passage holds a chosen one.
CHOSEN = 26
#: So many blocks at most are sent to every task instead of exchanging the texts.
MOST_BROADCAST = 1_000_000
#: Bytes of text that are hashed at once.
PIECE = 1 << 20


def text_lines(text: str, min_words: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Start, end (code points), words and 16-byte digest of each line of at least ``min_words`` words.

    The digest ignores case and how the words are spaced.
    """
    start = 0
    for line in text.split("\n"):
        words = line.lower().split()
        if len(words) >= min_words:
            yield start, start + len(line), len(words), blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest()
        start += len(line) + 1


def _lines(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            owner, found = [], []
            for at, text in enumerate(texts):
                lines = list(text_lines((text.as_py() or b"").decode("utf-8", "replace"), min_words))
                owner += [at] * len(lines)
                found += lines
            start, end, words, digest = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(owner, pa.int64())),
                    pa.array(start, pa.int64()),
                    pa.array(end, pa.int64()),
                    pa.array(words, pa.int64()),
                    pa.array(digest, pa.binary()),
                ],
                ["doc_id", "start", "end", "n_words", "digest"],
            )

    return run


class _Words:
    """The words of several texts: their hashes, A-Z lower-cased, and their places."""

    def __init__(self, texts: list[bytes]):
        data, self.offsets = join_texts(texts)
        self.starts, self.ends = word_bounds(data)
        self.hashes = hash_spans(LOWER[data], self.starts, self.ends)
        self.borders = np.searchsorted(self.starts, self.offsets)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.borders))
        self.chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        #: Whether the window that starts at a word lies in one text.
        self.whole = self.owner[: 1 - PASSAGE] == self.owner[PASSAGE - 1 :]

    def code_points(self, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return self.chars[at] - self.chars[self.offsets[owner]]


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, _Words]]:
    """The words of the batch's texts, some texts at a time, with the row of the first one."""
    texts, first, size = [], 0, 0
    for at, text in enumerate(batch.column("text")):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= PIECE or at == batch.num_rows - 1:
            words = _Words(texts)
            if words.whole.any():
                yield first, words
            texts, first, size = [], at + 1, 0


def _first_lowest(x: np.ndarray, size: int) -> np.ndarray:
    """The position of the lowest of every ``size`` neighbours, the first one of equals."""
    at, width = np.arange(len(x)), 1
    while width < size:
        step = min(width, size - width)
        left = x[:-step] <= x[step:]
        x, at = np.where(left, x[:-step], x[step:]), np.where(left, at[:-step], at[step:])
        width += step
    return at


class _Blocks:
    """All windows of ``PASSAGE`` words, in blocks of neighbours that have the same n-gram with the lowest hash.

    Equal windows have equal such n-grams. A block's id tells its windows and how
    they are spaced, so blocks of one id differ only in where they begin.
    """

    def __init__(self, words: _Words):
        grams = combine(words.hashes, CHOSEN)
        self.at = np.flatnonzero(words.whole)
        lowest = _first_lowest(grams, PASSAGE - CHOSEN + 1)[self.at]
        self.first = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
        self.size = np.diff(np.append(self.first, len(self.at)))
        self.gram = grams[lowest[self.first]]
        # Two n-grams cover a window.
        self.window = mix(grams[self.at] * np.uint64(3) + grams[self.at + PASSAGE - CHOSEN])
        self.owner = words.owner[self.at]
        self.word = self.at - words.borders[self.owner]
        self.start = words.code_points(words.starts[self.at], self.owner)
        self.end = words.code_points(words.ends[self.at + PASSAGE - 1], self.owner)
        self.begin = np.repeat(self.start[self.first], self.size)
        spacing = mix(((self.start - self.begin) << 32 | (self.end - self.begin)).astype(np.uint64))
        place = np.arange(len(self.at)) - np.repeat(self.first, self.size)
        self.place = place.astype(np.int32)
        self.id = np.add.reduceat(mix(self.window + spacing * np.uint64(5) + place.astype(np.uint64)), self.first).view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every text; ``length`` is that from a block's first character to its last."""
    for batch in batches:
        for first, words in _pieces(batch):
            found = _Blocks(words)
            at, last = found.first, found.first + found.size - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(first + found.owner[at])),
                    pa.array(found.word[at].astype(np.int32)),
                    pa.array(found.start[at].astype(np.int32)),
                    pa.array((found.end[last] - found.start[at]).astype(np.int32)),
                    pa.array(found.size.astype(np.int32)),
                    pa.array(found.gram.view(np.int64)),
                    pa.array(found.id),
                ],
                ["doc_id", "at", "start", "length", "size", "gram", "block"],
            )


def _in_text(owner: np.ndarray, block: np.ndarray) -> np.ndarray:
    """One number for a block's id and the text it is in."""
    return mix(block.view(np.uint64) + mix(owner.astype(np.uint64)))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the blocks that a text lists in ``blocks``, each where it first occurs in the text.

    ``several`` and ``twice`` mark those of blocks that are listed there too.
    """
    for batch in batches:
        for first, words in _pieces(batch):
            found = _Blocks(words)
            own = _in_text(found.owner[found.first], found.id)
            earliest = np.zeros(len(own), bool)
            earliest[np.unique(own, return_index=True)[1]] = True

            def marked(column: str) -> np.ndarray:
                lists = batch.column(column).slice(first, len(words.offsets) - 1)
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                listed = _in_text(owner, lists.flatten().to_numpy(zero_copy_only=False))
                return np.repeat(earliest & np.isin(own, listed), found.size)

            listed, several, twice = map(marked, ("blocks", "several", "twice"))
            at = np.flatnonzero(listed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(first + found.owner[at])),
                    pa.array(found.word[at].astype(np.int32)),
                    pa.array(found.start[at].astype(np.int32)),
                    pa.array((found.start - found.begin)[at].astype(np.int32)),
                    pa.array((found.end - found.begin)[at].astype(np.int32)),
                    pa.array(found.place[at]),
                    pa.array(several[at]),
                    pa.array(twice[at]),
                    pa.array(np.repeat(found.id, found.size)[at]),
                    pa.array(found.window[at].view(np.int64)),
                ],
                ["doc_id", "at", "start", "from", "to", "place", "several", "twice", "block", "window"],
            )


def _with_run(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Give the rows of each key whose ranges ``first`` to ``last`` follow one another without a gap the same ``run``."""
    before = Window.partitionBy(*keys).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("run", F.col("first") - F.coalesce(F.sum(F.col("last") - F.col("first") + 1).over(before), F.lit(0)))


def _origins(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """For every repeated block, which of its windows occur first where.

    Where all blocks around an n-gram are equal, the first block is the origin of
    the others. Else one block of each kind is taken apart into its windows.
    """
    mixed = classes.where("mixed")
    owners = mixed.groupBy(F.col("kept.doc_id").alias("_id")).agg(  # at most the blocks of one text
        F.collect_set("_block").alias("blocks"), F.collect_set(F.when(F.col("n") > 1, F.col("_block"))).alias("several"),
        F.collect_set(F.when(F.col("twice"), F.col("_block"))).alias("twice"),
    )
    if mixed.count() <= MOST_BROADCAST:
        owners = F.broadcast(owners)  # else the texts are exchanged
    near = texts.join(owners, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    kinds = "doc_id long, at int, start int, from int, to int, place int, several boolean, twice boolean, block long, window long"
    windows = stored(near.mapInArrow(_windows, kinds), "passage-windows")
    groups = windows.groupBy(F.col("window").alias("_window")).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "start")).alias("kept"))
    groups = stored(groups.where("n > 1").drop("n"), "repeated-windows")  # joined as plain rows, so that a very common one can be divided
    single = windows.join(groups, F.col("window") == F.col("_window"), "left").where("several OR _window IS NOT NULL")
    kept = F.when(F.col("_window").isNull(), F.struct("doc_id", "at", "start")).otherwise(F.col("kept"))
    single = single.withColumn("kept", kept).select(
        F.col("block").alias("_block"), F.col("place").alias("first"), F.col("place").alias("last"), "from", "to",
        F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.at").alias("kept_at"), F.col("kept.start").alias("kept_start"),
        (F.col("place") - F.col("kept.at")).alias("shift"), "twice",
    )
    keys = ["_block", "kept_doc_id", "shift"]
    part = F.when(F.col("twice"), F.col("first")).otherwise(F.col("run")).alias("part")
    parts = _with_run(single, keys).groupBy(*keys, part).agg(
        *[F.min(c).alias(c) for c in ("first", "from", "kept_at", "kept_start")], *[F.max(c).alias(c) for c in ("last", "to")]
    )
    whole = classes.where("NOT mixed").select(
        "_block", F.lit(0).alias("first"), (F.col("size") - 1).alias("last"), F.lit(0).alias("from"), F.col("length").alias("to"),
        F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.at").alias("kept_at"), F.col("kept.start").alias("kept_start"),
    )
    return stored(whole.unionByName(parts.select(*whole.columns)), "passage-origins")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every passage of at least ``PASSAGE`` words that already occurs earlier, wherever it starts.

    Columns and ranks are those of ``repeated_lines``. Words are runs without
    ASCII white space, A-Z lower-cased. Each row is one stretch of words equal to
    the one at ``kept_start``; stretches with different origins may overlap. Where
    a text repeats itself, its first ``PASSAGE`` words of the repetition stay.
    Of texts that share an id, stretches are given in parts.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    shared = texts.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(shared.select("_id", F.lit(True).alias("twice")), "shared-ids")
    with scratch(documents.sparkSession) as folder:
        blocks = texts.mapInArrow(_blocks, "doc_id long, at int, start int, length int, size int, gram long, block long")
        blocks = stored(blocks, "blocks", folder)
        common = blocks.groupBy(F.col("gram").alias("_gram")).agg(F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high"))
        common = common.where("n > 1").select("_gram", (F.col("low") != F.col("high")).alias("mixed"))
        common = stored(common, "common-ngrams", folder)  # joined as plain rows, so that a very common n-gram can be divided
        blocks = blocks.join(common, F.col("gram") == F.col("_gram")).join(shared, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        twice = F.col("twice").isNotNull()
        blocks = blocks.withColumns({"mixed": F.col("mixed") | twice, "twice": twice}).drop("gram", "_gram", "_id")
        blocks = stored(blocks, "common-blocks")
    classes = blocks.groupBy(F.col("block").alias("_block")).agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "start")).alias("kept"), *[F.max(c).alias(c) for c in ("mixed", "twice", "size", "length")]
    )
    origins = _origins(texts, stored(classes, "block-classes"))
    again = blocks.join(origins, F.col("block") == F.col("_block")).select(
        "doc_id", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last"),
        (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"),
        "kept_doc_id", "kept_start", (F.col("at") + F.col("first") - F.col("kept_at")).alias("shift"),
    )
    again = again.where(~F.col("doc_id").eqNullSafe(F.col("kept_doc_id")) | (F.col("shift") >= PASSAGE))
    keys = ["doc_id", "kept_doc_id", "shift"]
    return (
        _with_run(again, keys)
        .groupBy(*keys, "run")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            (F.sum(F.col("last") - F.col("first") + 1) + PASSAGE - 1).alias("n_words"),
            F.min("kept_start").cast("long").alias("kept_start"),
        )
        .select("doc_id", "start", "end", "n_words", "kept_doc_id", "kept_start")
    )


def repeated_text(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """All repeated lines and all repeated passages; a line may also lie in a passage."""
    return repeated_lines(documents, min_words).unionByName(repeated_passages(documents))


def repeated_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """Every line that already occurs earlier, with its place and the place of the occurrence that stays.

    Occurrences rank by ``doc_id``, then by position; the first one stays.
    Returns ``doc_id``, ``start`` and ``end`` (code points of the original
    text, end exclusive), ``n_words``, ``kept_doc_id`` and ``kept_start``.
    Lines of fewer than ``min_words`` words are left alone, since common
    phrases repeat by chance; so NULL and empty texts have no rows.
    """
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    lines = stored(
        rows.mapInArrow(_lines(min_words), "doc_id long, start long, end long, n_words long, digest binary"), "line-digests"
    )
    groups = lines.groupBy(F.col("digest").alias("_digest")).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("kept"))
    again = lines.join(groups.where("n > 1"), F.col("digest") == F.col("_digest"))
    return again.where(~(F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("start") == F.col("kept.start")))).select(
        "doc_id", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
            if spans:
                pieces, at = [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    pieces.append(text[at : span["start"]])
                    at = span["end"] + 1  # with its line end
                text = "".join([*pieces, text[at:]])
            texts.append(text)
        rest = batch.drop_columns(["text", "_spans"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())], [*rest.schema.names, "text"])


def remove_repeated_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """The documents without the lines that ``repeated_lines`` reports, and with ``n_chars`` to match."""
    spans = (
        repeated_lines(documents, min_words)
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set(F.struct("start", "end")).alias("_spans"))  # at most the lines of one text
    )
    joined = documents.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    rest = [f for f in joined.schema if f.name not in ("text", "_spans")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "text string"])
    cut = joined.mapInArrow(_cut, schema).select(*documents.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else cut
