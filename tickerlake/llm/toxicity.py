"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words are hashed to embeddings, as are their first letters, so that unseen
forms of a known stem are recognised. Filters over one, two and three
neighbouring words are pooled to their maximum over the text, so a single
passage in a long text suffices. Thresholds are calibrated for each language,
which is guessed from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.hashing import LOWER, hash_spans, join_texts, word_bounds

BUCKETS = 1 << 16
STEM_BYTES = 6
WIDTHS = (1, 2, 3)
LANGUAGE_BUCKETS = 1 << 12
#: Bytes between words: all of ASCII but letters and digits.
NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Texts above this size are scored whole, but not trained on.
MOST_TRAINING_BYTES = 50_000


def hashed_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words and of their stems, and where each text starts.

    Bucket 0 is padding: after each text as much as the widest filter needs.
    """
    data, offsets = join_texts(list(texts))
    data = LOWER[data]
    starts, ends = word_bounds(data, NO_WORD)
    limit = np.uint64(BUCKETS - 1)
    words = hash_spans(data, starts, ends) % limit + np.uint64(1)
    stems = hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES)) % limit + np.uint64(1)
    borders = np.searchsorted(starts, offsets)
    place = np.arange(len(starts)) + max(WIDTHS) * np.repeat(np.arange(len(texts)), np.diff(borders))
    first = borders[:-1] + max(WIDTHS) * np.arange(len(texts))
    both = np.zeros((2, len(starts) + max(WIDTHS) * len(texts)), np.int64)
    both[0, place], both[1, place] = words, stems
    return both[0], both[1], first


class HashedTexts:
    """Texts hashed once and read many times, in four bytes a word."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = []
        for at in range(0, len(texts), 32):
            words, stems, first = hashed_words(texts[at : at + 32])
            self.texts += np.split(np.stack([words, stems]).astype(np.uint16), first[1:], axis=1)

    def batch(self, chosen: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chosen texts in the form that ``hashed_words`` gives."""
        own = [self.texts[i] for i in chosen]
        both = np.concatenate(own, axis=1)
        return both[0], both[1], np.cumsum([0, *(t.shape[1] for t in own[:-1])])


@dataclass
class Classifier:
    """Embeddings of words and stems, filters by width, and the weights of the pooled filters."""

    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    constant: float
    languages: np.ndarray
    limits: np.ndarray

    @classmethod
    def fresh(cls, size: int, filters: int, seed: int) -> Classifier:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        words, stems = draw(BUCKETS, size, scale=0.1), draw(BUCKETS, size, scale=0.1)
        words[0] = stems[0] = 0
        by_width = [draw(w, size, filters, scale=0.5 / w) for w in WIDTHS]
        n = filters * len(WIDTHS)
        return cls(words, stems, by_width, np.zeros(n, np.float32), draw(n, scale=0.3), 0.0, np.zeros((LANGUAGE_BUCKETS, 1)), np.zeros(1))

    def activations(self, x: np.ndarray) -> np.ndarray:
        """All filters at all positions of a padded sequence of embeddings."""
        out = []
        for by_word in self.filters:
            total = x @ by_word[0]
            for k in range(1, len(by_word)):
                total[:-k] += x[k:] @ by_word[k]
            out.append(total)
        return np.maximum(np.concatenate(out, axis=1) + self.bias, 0)

    def guess_language(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        likely = self.languages[words % LANGUAGE_BUCKETS] * (words > 0)[:, None]
        return np.add.reduceat(likely, first).argmax(axis=1)

    def logits(self, words: np.ndarray, stems: np.ndarray, first: np.ndarray, calibrated: bool = True) -> np.ndarray:
        """Above 0 for toxic texts."""
        pooled = np.maximum.reduceat(self.activations(self.words[words] + self.stems[stems]), first)
        score = pooled @ self.output + self.constant
        return score - self.limits[self.guess_language(words, first)] if calibrated else score

    def learn(self, batch: tuple[np.ndarray, np.ndarray, np.ndarray], toxic: np.ndarray, rate: float, memory: dict) -> None:
        """One Adagrad step on a batch. Only the positions that won the pooling get a gradient."""
        words, stems, first = batch
        x = self.words[words] + self.stems[stems]
        act = self.activations(x)
        pooled = np.maximum.reduceat(act, first)
        error = (1 / (1 + np.exp(-(pooled @ self.output + self.constant))) - toxic) / len(toxic)
        back = error[:, None] * self.output * (pooled > 0)
        ends = np.append(first[1:], len(words))
        winner = np.stack([a + act[a:b].argmax(axis=0) for a, b in zip(first, ends)])

        def step(name: str, value: np.ndarray, gradient: np.ndarray) -> None:
            if name not in memory:
                memory[name] = np.full(value.shape, 1e-6, np.float32)
            past = memory[name]
            past += gradient * gradient
            value -= rate * gradient / np.sqrt(past)

        step("output", self.output, pooled.T @ error)
        self.constant -= rate * float(error.sum())
        step("bias", self.bias, back.sum(axis=0))
        per_width = self.filters[0].shape[2]
        places, gradients = [], []
        for i, by_word in enumerate(self.filters):
            cols = slice(i * per_width, (i + 1) * per_width)
            at, g = winner[:, cols], back[:, cols]
            change = np.zeros_like(by_word)
            for k in range(len(by_word)):
                here = np.minimum(at + k, len(x) - 1)
                change[k] = np.einsum("nfd,nf->df", x[here], g)
                places.append(here.ravel())
                gradients.append((g[:, :, None] * by_word[k].T[None]).reshape(-1, x.shape[1]))
            step(f"filter{i}", by_word, change)
        places, gradients = np.concatenate(places), np.concatenate(gradients)
        for name, table, ids in (("words", self.words, words), ("stems", self.stems, stems)):
            order = np.argsort(ids[places], kind="stable")
            used, starts = np.unique(ids[places][order], return_index=True)
            total = np.add.reduceat(gradients[order], starts)
            if name not in memory:
                memory[name] = np.full(table.shape, 1e-6, np.float32)
            past = memory[name]
            past[used] += total * total
            table[used] -= rate * total / np.sqrt(past[used])
            table[0] = 0


def train(texts: list[bytes], toxic: np.ndarray, languages: list[str | None], epochs: int = 8, seed: int = 3) -> Classifier:
    """Fit the classifier on three quarters of the texts and calibrate each language's threshold on the rest."""
    model = Classifier.fresh(8, 8, seed)
    if not texts:
        model.output[:] = 0  # every text then scores 0.5
        return model
    names = sorted({x or "" for x in languages})
    language = np.array([names.index(x or "") for x in languages])
    counts = np.ones((LANGUAGE_BUCKETS, len(names)))
    hashed = HashedTexts(texts)
    for i, (words, _) in enumerate(hashed.texts):
        counts[:, language[i]] += np.bincount(words[words > 0] % LANGUAGE_BUCKETS, minlength=LANGUAGE_BUCKETS)
    model.languages = np.log(counts / counts.sum(axis=0))
    model.limits = np.zeros(len(names))

    rng, memory = np.random.default_rng(seed), {}
    order = rng.permutation(len(texts))
    held, used = order[: len(texts) // 4], order[len(texts) // 4 :]
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), 32):
            batch = used[at : at + 32]
            model.learn(hashed.batch(batch), toxic[batch], 0.05, memory)
    if len(held):
        score = np.concatenate([model.logits(*hashed.batch(held[at : at + 64]), False) for at in range(0, len(held), 64)])
        for k in range(len(names)):
            own = language[held] == k
            if toxic[held][own].sum() >= 10 and (1 - toxic[held][own]).sum() >= 10:
                model.limits[k] = best_limit(score[own], toxic[held][own])
    return model


def best_limit(score: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest mistakes, halfway between the scores around it."""
    order = np.argsort(score)
    s, t = score[order], toxic[order]
    mistakes = np.concatenate(([0], np.cumsum(t))) + np.concatenate(([0], np.cumsum((1 - t)[::-1])))[::-1]
    best = np.flatnonzero(mistakes == mistakes.min())
    at = best[len(best) // 2]
    return float((s[max(at - 1, 0)] + s[min(at, len(s) - 1)]) / 2)


def _score(model: Classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            scores, at = [], 0
            while at < len(texts):
                upto, size = at, 0
                while upto < len(texts) and (upto == at or size + len(texts[upto]) <= 1 << 20):
                    size += len(texts[upto])
                    upto += 1
                scores.append(1 / (1 + np.exp(-np.clip(model.logits(*hashed_words(texts[at:upto])), -500, 500))))
                at = upto
            score = np.concatenate([*scores, np.zeros(0)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return run


def fit_classifier(documents: DataFrame, labels: DataFrame, most_documents: int = 8000) -> Classifier:
    """Train on at most ``most_documents`` labelled documents, up to half of them toxic, chosen by a hash of their id."""
    known = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("_id"), "toxic").distinct()
    pick = lambda value: known.where(F.col("toxic") == value).orderBy(F.xxhash64("_id"), "_id").limit(most_documents // 2)
    # A sample of fixed size.
    sample = documents.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(pick(1).unionByName(pick(0))), F.col("doc_id") == F.col("_id")
    )
    rows = sample.where(F.octet_length("text") <= MOST_TRAINING_BYTES).select("doc_id", "lang", "text", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"])
    return train([bytes(t) for t in rows["text"]], rows["toxic"].to_numpy(np.float64), list(rows["lang"]))


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, most_documents: int = 8000) -> DataFrame:
    """Score every whole text by a classifier that learns from ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic)
    and ``predicted`` (1 from a score of 0.5). Documents for which the condition
    ``held_out`` on ``doc_id`` is true are never learned from. A NULL or empty
    text gets the score of a text without words. Without labels all score 0.5.
    """
    model = fit_classifier(documents, labels.where(~held_out), most_documents)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    scored = rows.mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
