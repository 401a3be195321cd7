"""Token ids as binary shards with keyed access through minimal perfect hashing.

Documents are ordered by key and cut into shards. A shard has two files. The
payload, ``<n>.ids``, is nothing but the ids of its documents, one after the
other, in two bytes each where the vocabulary allows it. The index,
``<n>.index``, holds a minimal perfect hash function over the shard's keys: it
gives every key a slot of its own and leaves no slot empty. The slot stores a
fingerprint of the key, which exposes keys that are not there, and where the
key's documents begin. So a document is found in constant time, and the index
takes a few bytes a document, however long the keys are.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.hashing import mix
from tickerlake.llm.storage import stored

#: Bits per key in each level of the hash function; more bits mean fewer levels.
BITS_PER_KEY = 2
#: Bytes of text encoded, or of payload read, at once.
PIECE = 1 << 22
#: A task forgets its words beyond so many, so that its memory stays bounded.
MOST_WORDS = 1_000_000
MANIFEST = "shard long, first_key long, last_key long, n_documents long, n_unkeyed long, n_ids long, width int"

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


@dataclass
class PerfectHash:
    """A minimal perfect hash function: level after level, the keys that share a bit with no other are settled.

    ``bits`` holds all levels in 64-bit words, ``ends`` the word at which each
    level ends, and ``before`` the set bits before each word. A key's slot is
    the number of set bits before its own.
    """

    bits: np.ndarray
    ends: np.ndarray
    before: np.ndarray

    @staticmethod
    def _place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(64 * words)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct unsigned 64-bit keys."""
        levels, ends = [np.zeros(0, np.uint64)], [0]
        while len(keys):
            words = -(-BITS_PER_KEY * len(keys) // 64)
            place = cls._place(keys, len(levels) - 1, words)
            alone = np.bincount(place.astype(np.int64), minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8").astype(np.uint64))
            ends.append(ends[-1] + words)
            keys = keys[~alone[place.astype(np.int64)]]
        bits = np.concatenate(levels)
        return cls(bits, np.array(ends[1:], np.int64), np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64))))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. Keys outside the function get -1 or any slot."""
        out = np.full(len(keys), -1, np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, end in enumerate(self.ends):
            place = self._place(keys[open_], level, int(end - start))
            word, bit = start + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ~(_ALL << bit)
            out[open_[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            open_, start = open_[~hit], end
        return out


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(0x632BE59BD9B4E019)) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Where the documents of each key lie in one payload.

    ``bounds`` are the offsets of the documents in ids. Documents without a key
    come first; those of one key follow one another.
    """

    PARTS = ("bits", "ends", "before", "fingerprints", "first", "count", "bounds", "unkeyed")

    def __init__(self, parts: Sequence[np.ndarray]):
        bits, ends, before, self.fingerprints, self.first, self.count, self.bounds, unkeyed = parts
        self.function, self.unkeyed = PerfectHash(bits, ends, before), int(unkeyed[0])

    @classmethod
    def build(cls, keys: np.ndarray, unkeyed: int, lengths: np.ndarray) -> ShardIndex:
        """For the sorted ``keys`` of all documents but the ``unkeyed`` ones before them, and the ids of each document."""
        distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
        hashed = distinct.view(np.uint64)
        function = PerfectHash.build(hashed)
        order = np.argsort(function.slots(hashed))
        bounds = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        return cls(
            [function.bits, function.ends, function.before, _fingerprint(hashed)[order], first[order] + unkeyed, count[order], bounds, np.array([unkeyed])]
        )

    def to_bytes(self) -> bytes:
        out, f = io.BytesIO(), self.function
        parts = (f.bits, f.ends, f.before, self.fingerprints, self.first, self.count, self.bounds, np.array([self.unkeyed]))
        np.savez(out, **dict(zip(self.PARTS, parts)))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        with np.load(io.BytesIO(data)) as parts:
            return cls([parts[name] for name in cls.PARTS])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document and the number of documents of each key; none for keys that are not here."""
        hashed = keys.view(np.uint64)
        if not len(self.first):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        slot = self.function.slots(hashed)
        known = (slot >= 0) & (self.fingerprints[slot] == _fingerprint(hashed))
        return self.first[slot], np.where(known, self.count[slot], 0)


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    For tokenizers that drop white space. If the tokenizer also lower-cases and
    keeps letters apart from punctuation, words are lower-cased and lose the
    punctuation at their end first, so that fewer different ones remain. Texts
    with special tokens are left as they are.
    """

    _TAIL = re.compile(rb"(?<=[a-z0-9])[!-/:-@\[-`{-~]+(?!\S)")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        marks = [chr(c) for c in range(33, 127) if not chr(c).isalnum()]
        pairs = [(f"Xz9{m}", f"xz9 {m}") for m in [*marks, "".join(marks), *(m + n for m in ".,')" for n in marks)]]
        self.plain = any(self._ids([a]) != self._ids([b]) for a, b in pairs)
        merge, samples = self.tokenizer.model.tokenize, ["a", "the", "xqzjw", "internationally", "s"]
        #: Whether a word of small letters only is merged as it stands.
        self.direct = not self.plain and self._ids(samples) == [[t.id for t in merge(w)] for w in samples]
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.pool, self.size = np.zeros(1 << 20, np.uint32), 0
        self.first, self.count = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)

    def _ids(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _words(self, text: bytes) -> list[bytes]:
        lowered = text.lower()
        if self.plain or any(s in lowered for s in self.special):
            return text.split()
        return self._TAIL.sub(rb" \g<0>", lowered).split()

    def _learn(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            if self.direct:
                # Without the steps before merging, most words take a third of the time.
                merge = self.tokenizer.model.tokenize
                others = iter(self._ids([w.decode("utf-8", "replace") for w in part if not w.isalpha()]))
                ids = [[t.id for t in merge(w.decode())] if w.isalpha() else next(others) for w in part]
            else:
                ids = self._ids([w.decode("utf-8", "replace") for w in part])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            total, known = int(lengths.sum()), len(self.numbers)
            while self.size + total > len(self.pool):
                self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
            while known + len(part) > len(self.first):
                self.first, self.count = (np.concatenate((x, np.zeros_like(x))) for x in (self.first, self.count))
            self.pool[self.size : self.size + total] = np.fromiter((i for one in ids for i in one), np.uint32, total)
            self.first[known : known + len(part)] = self.size + np.cumsum(lengths) - lengths
            self.count[known : known + len(part)] = lengths
            self.size += total
            self.numbers.update(zip(part, range(known, known + len(part))))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each text (UTF-8)."""
        if len(self.numbers) > MOST_WORDS:
            self._forget()
        words = [self._words(t) for t in texts]
        self._learn(list(set().union(*words).difference(self.numbers)))
        out = []
        for own in words:
            number = np.fromiter(map(self.numbers.__getitem__, own), np.int64, len(own))
            n = self.count[number]
            begin = np.cumsum(n) - n
            out.append(self.pool[np.repeat(self.first[number] - begin, n) + np.arange(n.sum())])
        return out


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch, some at a time, with the row of the first one."""
    texts, first, size = [], 0, 0
    for at, text in enumerate(batch.column("text")):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= PIECE or at == batch.num_rows - 1:
            yield first, texts
            texts, first, size = [], at + 1, 0


def _write(folder: str, tokenizer_file: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        files, root = fs.FileSystem.from_uri(folder)
        encoder = WordEncoder(SparkFiles.get(tokenizer_file))
        end = np.array([] if end_id is None else [end_id], np.uint32)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), (end_id or 0) + 1) <= 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        name, draft = f"{root}/{shard:06d}", uuid.uuid4().hex
        keys, lengths, unkeyed, out = [], [], 0, None
        for batch in batches:
            own = batch.column("key")
            unkeyed += own.null_count
            keys.append(own.drop_null().to_numpy())
            for _, texts in _pieces(batch):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{name}.ids.{draft}", compression=None)
                for ids in encoder.encode(texts):
                    ids = np.concatenate((ids, end))
                    lengths.append(len(ids))
                    out.write(ids.astype(f"<u{width}").tobytes())
        if out is None:
            return
        out.close()
        keys, lengths = np.concatenate(keys), np.array(lengths, np.int64)
        with files.open_output_stream(f"{name}.index.{draft}", compression=None) as index:
            index.write(ShardIndex.build(keys, unkeyed, lengths).to_bytes())
        # A repeated attempt writes the same bytes, and its files replace the earlier ones whole.
        for kind in ("ids", "index"):
            files.move(f"{name}.{kind}.{draft}", f"{name}.{kind}")
        first, last = (int(keys[0]), int(keys[-1])) if len(keys) else (None, None)
        row = (shard, first, last, len(lengths), unkeyed, int(lengths.sum()), width)
        names = [c.split()[0] for c in MANIFEST.split(", ")]
        types = [pa.int32() if n == "width" else pa.int64() for n in names]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    return run


def write_token_shards(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None, shard_bytes: int = 48 << 20
) -> DataFrame:
    """Encode every whole text and write the ids to shards in the new ``folder``, in ascending order of ``doc_id``.

    ``end_id`` is appended to every document. A shard holds about
    ``shard_bytes`` bytes of text; the larger it is, the more often a task meets
    words that it has encoded before. Returns the manifest, a line a
    shard, which is also kept in the folder. A NULL text counts as empty.
    Documents without an id come first; those that share one keep together and
    are ordered by a hash of their texts. An empty table gives no shard.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_path)
    rows = documents.select(F.col("doc_id").cast("long").alias("key"), F.col("text").cast("binary").alias("text"))
    order = ["key", F.xxhash64("text")]
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = rows.repartitionByRange(size // shard_bytes + 1, *order).sortWithinPartitions(*order)
    return stored(dealt.mapInArrow(_write(folder, os.path.basename(tokenizer_path), end_id), MANIFEST), "manifest", folder)


def _route(shards: list):
    """Pair every key with the shards whose range it lies in: one, unless many documents share the key."""
    keyed = [s for s in shards if s["first_key"] is not None]
    first, last, number = (np.array([s[c] for s in keyed], np.int64) for c in ("first_key", "last_key", "shard"))
    unkeyed = np.array([s["shard"] for s in shards if s["n_unkeyed"]], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            keys = column.drop_null().to_numpy()
            low = np.searchsorted(last, keys, "left")
            n = np.maximum(np.searchsorted(first, keys, "right") - low, 0)
            shard = number[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            missing = unkeyed if column.null_count else unkeyed[:0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((shard, missing))), pa.concat_arrays([pa.array(np.repeat(keys, n), pa.int64()), pa.nulls(len(missing), pa.int64())])],
                ["shard", "key"],
            )

    return run


def _read(folder: str, starts: dict[int, tuple[int, int]]):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(index: ShardIndex, keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The key and the number of every document wanted, in the order of the payload."""
        own = keys.drop_null().to_numpy()
        first, count = index.find(own)
        found = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        order = np.argsort(found, kind="stable")
        unkeyed = index.unkeyed if keys.null_count else 0
        names = pa.concat_arrays([pa.nulls(unkeyed, pa.int64()), pa.array(np.repeat(own, count)[order], pa.int64())])
        return names, np.concatenate((np.arange(unkeyed), found[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        held, index = None, None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            for shard in np.unique(shards).tolist():
                if shard != held:
                    with files.open_input_file(f"{root}/{shard:06d}.index") as source:
                        held, index = shard, ShardIndex.from_bytes(source.read())
                keys, found = documents(index, batch.column("key").filter(pa.array(shards == shard)))
                base, width = starts[shard]
                begin, end = index.bounds[found], index.bounds[found + 1]
                with files.open_input_file(f"{root}/{shard:06d}.ids") as source:
                    at = 0
                    while at < len(found):
                        # Neighbouring documents are read together.
                        upto = at + 1
                        while upto < len(found) and begin[upto] == end[upto - 1] and (end[upto] - begin[at]) * width <= PIECE:
                            upto += 1
                        source.seek(int(begin[at]) * width)
                        data = np.frombuffer(source.read(int(end[upto - 1] - begin[at]) * width), f"<u{width}").astype("<u4")
                        pieces = [data[b:e].tobytes() for b, e in zip(begin[at:upto] - begin[at], end[at:upto] - begin[at])]
                        n = end[at:upto] - begin[at:upto]
                        columns = [keys.slice(at, upto - at), pa.array(base + begin[at:upto]), pa.array(n), pa.array(pieces, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, schema=schema)
                        at = upto

    return run


def read_token_shards(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Look documents up by their keys, the only column of ``keys``.

    Returns ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers): a row for
    each document of each key. Keys that repeat count once, a NULL finds the
    documents without an id, and unknown keys find nothing (but for a chance of
    one in four thousand million each).
    """
    # One line a shard.
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy("shard").collect()
    starts, at = {}, 0
    for s in shards:
        starts[s["shard"]] = (at, s["width"])
        at += s["n_ids"]
    wanted = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).distinct()
    routed = wanted.mapInArrow(_route(shards), "shard long, key long")
    dealt = routed.repartitionById(max(1, len(shards)), F.col("shard").cast("int")).sortWithinPartitions("shard", "key")
    return dealt.mapInArrow(_read(folder, starts), "doc_id long, start long, n_tokens long, ids binary")
