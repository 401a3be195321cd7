"""Byte-pair encoding with a lexicon of frequent words, and decoding.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer: an automaton that shares both beginnings and ends
of words and leads each word to its token ids. It is one file, which every task
maps into memory. Words outside the lexicon are merged exactly, once a batch.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of text that a task encodes at once.
PIECE = 1 << 20
#: A task that counts more than so many different words forgets the rarer half.
MOST_WORDS = 200_000


class Lexicon:
    """Words (bytes) to token ids, as arrays over states and arcs.

    An arc carries the number of words that sort before those behind it, so
    that the sum along a word's path is its number, which finds its ids.
    """

    PARTS = ("arcs", "targets", "skips", "final", "offsets", "ids")

    def __init__(self, parts: Sequence[np.ndarray]):
        for name, part in zip(self.PARTS, parts):
            setattr(self, name, part)

    @classmethod
    def compile(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        """Build the smallest automaton for the words, adding them in sorted order."""
        words = sorted(w for w in entries if w)
        known: dict[tuple, int] = {}
        states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        path: list[list] = [[False, []]]  # the newest word's states: final, arcs

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                shape = (final, tuple(arcs))
                if shape not in known:
                    known[shape] = len(states)
                    states.append(shape)
                path[-1][1][-1] = (path[-1][1][-1][0], known[shape])

        last = b""
        for word in words:
            same = len(os.path.commonprefix([last, word]))
            close(same)
            for byte in word[same:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = word
        close(0)
        root = len(states)
        states.append((path[0][0], tuple(path[0][1])))
        size, rows = [0] * len(states), []
        for state, (final, arcs) in enumerate(states):  # targets come before their sources
            before = int(final)
            for byte, target in arcs:
                rows.append(((root - state) << 8 | byte, root - target, before))
                before += size[target]
            size[state] = before
        rows.sort()
        arcs, targets, skips = np.array(rows, np.uint32).reshape(-1, 3).T
        final = np.array([f for f, _ in reversed(states)], np.uint32)
        offsets = np.cumsum([0, *(len(entries[w]) for w in words)]).astype(np.uint32)
        ids = np.array([i for w in words for i in entries[w]], np.uint32)
        return cls([np.ascontiguousarray(a) for a in (arcs, targets, skips, final, offsets, ids)])

    def save(self, path: str) -> None:
        parts = [getattr(self, name) for name in self.PARTS]
        np.save(path, np.concatenate([np.array([len(p) for p in parts], np.uint32), *parts]))

    @classmethod
    def load(cls, path: str) -> Lexicon:
        """Map a saved lexicon into memory; processes on one machine share its pages."""
        whole = np.load(path, mmap_mode="r")
        ends = np.cumsum([len(cls.PARTS), *map(int, whole[: len(cls.PARTS)])])
        return cls([whole[a:b] for a, b in zip(ends, ends[1:])])

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's number, or -1; all words take a step through the automaton at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, number = np.zeros(len(words), np.uint32), np.zeros(len(words), np.int64)
        out = np.full(len(words), -1, np.int64)
        active, step = np.flatnonzero(lengths), 0
        while len(active) and len(self.arcs):
            key = (state[active] << np.uint32(8)) | data[starts[active] + step]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            there = self.arcs[arc] == key
            active, arc = active[there], arc[there]
            state[active] = self.targets[arc]
            number[active] += self.skips[arc]
            step += 1
            ended = lengths[active] == step
            done = active[ended & (self.final[state[active]] > 0)]
            out[done] = number[done]
            active = active[~ended]
        return out


class _Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts as the tokenizer does, through the lexicon where it knows a word."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon):
        self.tokenizer, self.lexicon = tokenizer, lexicon
        self.vocabulary = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def encode(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """The token ids of each text (UTF-8)."""
        numbering = _Numbering()
        coded = [np.fromiter(map(numbering.__getitem__, t.split()), np.int32) for t in texts]
        words = list(numbering)
        number = self.lexicon.find(words)
        unseen = np.flatnonzero(number < 0)
        known = np.maximum(number, 0)
        offsets = np.append(self.lexicon.offsets, self.lexicon.offsets[-1]).astype(np.int64)
        first = offsets[known]
        count = offsets[known + 1] - first
        merged, size = [np.asarray(self.lexicon.ids)], len(self.lexicon.ids)
        for at in range(0, len(unseen), 5_000):
            part = unseen[at : at + 5_000]
            ids = encode_words(self.tokenizer, [words[i] for i in part])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            count[part] = lengths
            first[part] = size + np.cumsum(lengths) - lengths
            merged.append(np.fromiter((i for one in ids for i in one), np.uint32, lengths.sum()))
            size += int(lengths.sum())
        pool = np.concatenate(merged)
        for codes in coded:
            n = count[codes]
            begin = np.cumsum(n) - n
            yield pool[np.repeat(first[codes] - begin, n) + np.arange(n.sum())]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, set apart by spaces, as a tokenizer without a decoder gives them."""
        return " ".join(map(self.vocabulary.__getitem__, ids.tolist()))


def encode_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> list[list[int]]:
    """Merge each word by itself. White space is dropped, so a text's ids are those of its words in order."""
    return [e.ids for e in tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]


def _frequent(share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[bytes] = Counter()
        total = 0  # of the words forgotten
        for batch in batches:
            for text in batch.column(0):
                count.update((text.as_py() or b"").split())
                if len(count) > MOST_WORDS:
                    total += count.total()
                    count = Counter(dict(count.most_common(MOST_WORDS // 2)))
                    total -= count.total()
        least = max(2, share * (total + count.total()))
        kept = [(w, n) for w, n in count.items() if n >= least]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    return run


def build_lexicon(documents: DataFrame, tokenizer_path: str, size: int = 50_000, share: float = 2e-6) -> Lexicon:
    """Compile the ``size`` most frequent words of all documents.

    A word with at least ``share`` of all words has that share in some task's
    part as well, so tasks report only such words. A task with very many words
    may miss some that are about as rare; these are then merged like other rare
    words, with the same result.
    """
    counted = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(_frequent(share), "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect()
    words = [bytes(r["word"]) for r in top]
    tokenizer = _plain_tokenizer(tokenizer_path)
    return Lexicon.compile(dict(zip(words, encode_words(tokenizer, words))) if words else {})


def _plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _encoder(lexicon_path: str, tokenizer_path: str) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(_plain_tokenizer(tokenizer_path), Lexicon.load(lexicon_path))


def _encode(lexicon_file: str, tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _encoder(SparkFiles.get(lexicon_file), SparkFiles.get(tokenizer_file))
        for batch in batches:
            at, lengths = 0, pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths, dtype=np.int64)
            while at < len(ends):
                upto = max(at + 1, int(np.searchsorted(ends, ends[at] - lengths[at] + PIECE, "right")))
                rows = []
                for ids in encoder.encode([t or b"" for t in batch.column(1).slice(at, upto - at).to_pylist()]):
                    data = ids.astype("<u4").tobytes()
                    decoded = encoder.decode(ids).encode("utf-8", "replace")
                    rows.append((len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(decoded).hexdigest(), data))
                counts, hashes, decoded, data = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, upto - at), pa.array(counts, pa.int64()), pa.array(hashes), pa.array(decoded), pa.array(data, pa.binary())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
                )
                at = upto

    return run


def encode_documents(documents: DataFrame, tokenizer_path: str, lexicon_size: int = 50_000) -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer_path`` is a file of the tokenizers library whose pre-tokenizer
    drops white space. Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers), ``ids_sha256`` and ``decoded_sha256``, the SHA-256
    of ``ids`` and of the decoded text in UTF-8. A NULL text counts as empty.
    """
    context = documents.sparkSession.sparkContext
    lexicon = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}.npy")
    build_lexicon(documents, tokenizer_path, lexicon_size).save(lexicon)
    # Spark hands both files to every executor, also to those that join later.
    context.addFile(lexicon)
    context.addFile(tokenizer_path)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"
    return rows.mapInArrow(_encode(os.path.basename(lexicon), os.path.basename(tokenizer_path)), schema)
