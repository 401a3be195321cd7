"""Quality rules whose verdicts depend on the host a document comes from.

Every document is measured on its own. Then the failures of each rule are
summed per host, and each host's failure rate is shrunk towards what is usual
among all hosts, by a beta prior fitted to them. One broken page on a good host
may be an accident and stays; on a host that breaks the rule again and again,
every page that breaks it goes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Failed by documents that no host's good name can save.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
#: Rules judged together with the host's record. A document without words breaks none of them.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "50 * n_dup_lines > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}


def measure_text(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one whole text.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words inside any window of three that occurs at least twice.
    """
    words = text.encode("utf-8", "replace").split()
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        count, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if count[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        rows = [measure_text((t.as_py() or b"").decode("utf-8", "replace")) for t in texts]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(MEASURES)
        keys = [batch.column(batch.schema.get_field_index(k)) for k in ("doc_id", "source")]
        yield pa.RecordBatch.from_arrays([*keys, *columns], ["doc_id", "source", *MEASURES])


def measure_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the ``MEASURES`` of every document; a NULL text counts as empty."""
    rows = documents.select("doc_id", "source", F.col("text").cast("binary").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"doc_id {kinds['doc_id']}, source {kinds['source']}, " + ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(_measure, schema)


def host_rates(measured: DataFrame, rules: dict[str, str] = HOST_RULES, base: str = BASE_RULE) -> DataFrame:
    """Each host's shrunk failure rate of every rule, and of the base rule as ``base``.

    The beta prior of a rule has the mean and variance of the hosts' own rates
    (method of moments), so small hosts lean on what is usual and large ones on
    their own record. Documents without a host are one host, NULL.
    """
    fails = {**rules, "base": base}
    hosts = stored(
        measured.groupBy("source").agg(
            F.count("*").alias("n_docs"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in fails.items()]
        ),
        "host-failures",
    )
    moments = hosts.agg(
        *[F.avg(F.col(r) / F.col("n_docs")).alias(f"{r}_mean") for r in fails],
        *[F.var_pop(F.col(r) / F.col("n_docs")).alias(f"{r}_var") for r in fails],
    ).first()

    def shrunk(rule: str) -> Column:
        mean, var = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_var"] or 0.0
        # Hosts that agree fully say nothing about their spread: the prior then weighs as much as 1,000 documents.
        weight = min(1000.0, max(2.0, mean * (1 - mean) / var - 1)) if var > 0 else 1000.0
        return ((F.col(rule) + mean * weight) / (F.col("n_docs") + weight)).alias(f"{rule}_rate")

    return hosts.select("source", "n_docs", *[shrunk(r) for r in fails])


def judge_documents(
    documents: DataFrame, tolerated: float = 0.01, hopeless: float = 0.75, rules: dict[str, str] = HOST_RULES
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns ``doc_id``, ``source``, the ``MEASURES``, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated windows) and ``kept``.
    A document goes when it fails the base rule, when it breaks a rule that
    more than ``tolerated`` of its host's documents break, or when more than
    ``hopeless`` of its host's documents fail the base rule. Rates are the
    shrunk ones of ``host_rates``.
    """
    measured = stored(measure_documents(documents), "document-measures")
    rates = host_rates(measured, rules)
    bad = [F.col(f"{r}_rate") > tolerated for r in rules]
    verdicts = rates.select(
        F.col("source").alias("_source"), (F.col("base_rate") > hopeless).alias("_all"), *[b.alias(f"_{r}") for r, b in zip(rules, bad)]
    ).where(reduce(Column.__or__, [F.col("_all"), *[F.col(f"_{r}") for r in rules]]))
    broken = reduce(Column.__or__, [F.expr(rule) & F.coalesce(f"_{r}", F.lit(False)) for r, rule in rules.items()])
    judged = measured.join(verdicts, F.col("source").eqNullSafe(F.col("_source")), "left")
    base_failed = F.expr(BASE_RULE)
    return judged.select(
        "doc_id",
        "source",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~(base_failed | F.coalesce("_all", F.lit(False)) | broken)).alias("kept"),
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their columns as they are.

    Every row is judged by its own text and host, so missing and repeated ids
    do no harm.
    """
    # Rows of one key have the same host and text, so they have the same verdict.
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64("source", "text").alias("key"))
    judged = judge_documents(documents.select(F.xxhash64("source", "text").alias("doc_id"), "source", "text"))
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct()
    # Stored, its size is known, and a small one spares the texts an exchange.
    return keyed.join(stored(rejected, "rejected-texts"), "key", "left_anti").select("row.*")
