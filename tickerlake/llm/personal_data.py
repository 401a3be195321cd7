"""Personal data in texts: generous candidates, chosen by boosted trees.

Plain rules find what is certain. They miss data that runs into its
neighbours, such as a card number followed by another number. So a second set
of patterns proposes spans generously, and gradient-boosted trees over their
format and context decide. The trees learn from the spans that the plain rules
confirm anywhere in the corpus, and each kind's threshold is the lowest score at
which nearly all candidates are confirmed ones.

Some candidates are disguised, in a form that the plain rules never match:
e-mail addresses such as ``name [at] host.com`` and phone numbers without ``+``.
For these the confirmed spans are rewritten into that form, where they stand, as
examples of personal data; look-alikes such as prices, times and ranges of pages
are the examples against. Thresholds are set on texts that the trees have not
learned from.

All work on texts is done by Spark's own functions. Training needs only the
number of candidates for each combination of features, a table of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
_DIGIT_OR_JOINED = r"(?<![0-9])(?<![0-9][\x20-])"
#: Possessive quantifiers and look-behinds keep matching linear on very long runs; they find the same spans.
RULES = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Only whole runs of 14 to 19 digits can pass.
    "card": _DIGIT_OR_JOINED + r"[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "email": rf"(?<!{_LOCAL})[A-Za-z0-9]{_LOCAL}*+\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20\.\x20|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])(?!\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?)?\([0-9]{2,4}\)[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])",
}
CUES = r"(?i)(?:mail|contact|host|server|address|card|visa|pay|tel|phone|call|fax|mobile)[^A-Za-z]*$"
FEATURES = ("kind", "disguised", "valid", "joined_left", "joined_right", "spaced", "cue", "length")
SPAN = "struct<start:long,kind:int,end:long>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        # A year in brackets before a range of pages is no area code.
        return F.length(digits).between(10, 15) & ~value.rlike(r"^\((?:19|20)[0-9]{2}\)")
    # Prices and times follow "(at)" too, but do not end like a host.
    return value.contains("@") | value.rlike(r"[.\])]\x20?[A-Za-z]{2,}$")


def _disguised(kind: str, value: Column) -> Column:
    """Whether a candidate has a form that the plain rules cannot match."""
    return {"email": F.lit(True), "phone": ~value.startswith("+")}.get(kind, F.lit(False))


def _in_disguise(kind: str, value: Column) -> Column:
    """A confirmed e-mail address or phone number in the form that the plain rules do not match."""
    if kind == "email":
        return F.replace(value, F.lit("@"), F.lit(" [at] "))
    national = F.regexp_replace(F.regexp_replace(value, "[^0-9]", ""), "^[0-9]*?([0-9]{2})([0-9]{4})([0-9]{4})$", "($1) $2-$3")
    return F.when(value.contains("("), F.regexp_replace(value, r"^[^(]*", "")).otherwise(national)


def _matches(text: str, found: str, pieces: str, kind: int) -> Column:
    """The matches in ``found`` with their offsets, given the text between them in ``pieces``."""
    start = F.struct(
        F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string,before:string,after:string>>").alias("spans"),
        F.lit(0).cast("long").alias("at"),
    )

    def add(state: Column, i: Column) -> Column:
        begin = state["at"] + F.char_length(F.get(pieces, i))
        end = begin + F.char_length(F.get(found, i))
        span = F.struct(
            begin.alias("start"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            F.get(found, i).alias("value"),
            F.right(F.get(pieces, i), F.lit(24)).alias("before"),
            F.left(F.get(pieces, i + 1), F.lit(1)).alias("after"),
        )
        return F.struct(F.concat(state["spans"], F.array(span)).alias("spans"), end.alias("at"))

    steps = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, add)["spans"]


def _find(documents: DataFrame, patterns: dict[str, str], prefix: str) -> DataFrame:
    """Add an array column ``<prefix>_<kind>`` with each kind's matches and whether they are valid."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = documents.withColumns({f"_f_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    documents = documents.withColumns(
        {f"_p_{k}": F.when(F.size(f"_f_{k}") > 0, F.split(text, p, -1)) for k, p in patterns.items()}
    )
    spans = {f"{prefix}_{k}": _matches("text", f"_f_{k}", f"_p_{k}", KINDS.index(k)) for k in patterns}
    documents = documents.withColumns(spans)
    return documents.drop(*[f"_{x}_{k}" for x in "fp" for k in patterns])


def find_candidates(documents: DataFrame) -> DataFrame:
    """Add what the rules confirm and what may be personal data to the documents.

    ``sure`` holds the confirmed spans, ``maybe`` the candidates with their
    features, and ``examples`` those of confirmed spans rewritten in disguise.
    ``apart`` marks the quarter of all texts that thresholds are set on.
    """
    found = _find(_find(documents, RULES, "_sure"), CANDIDATES, "_maybe")

    def confirmed(kind: str) -> Column:
        return F.transform(
            F.filter(f"_sure_{kind}", lambda s: _valid(kind, s["value"])),
            lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")),
        )

    def described(kind: str, spans: str | Column, rewrite=lambda value: value) -> Column:
        def describe(s: Column) -> Column:
            value = rewrite(s["value"])
            return F.struct(
                s["start"].alias("start"),
                s["end"].alias("end"),
                s["kind"].alias("kind"),
                _disguised(kind, value).cast("int").alias("disguised"),
                _valid(kind, value).cast("int").alias("valid"),
                s["before"].rlike(r"[\p{L}\p{N}_=\"]$").cast("int").alias("joined_left"),
                s["after"].rlike(r"^[\p{L}\p{N}_\"]").cast("int").alias("joined_right"),
                value.rlike(r"[\x20().-]").cast("int").alias("spaced"),
                s["before"].rlike(CUES).cast("int").alias("cue"),
                F.least(F.length(value), F.lit(24)).alias("length"),
            )

        return F.transform(spans, describe)

    def example(kind: str) -> Column:
        rewrite = lambda value: _in_disguise(kind, value)
        proposed = lambda s: _valid(kind, s["value"]) & rewrite(s["value"]).rlike(f"^(?:{CANDIDATES[kind]})$")
        return F.filter(described(kind, F.filter(f"_sure_{kind}", proposed), rewrite), lambda s: s["valid"] == 1)

    sure = F.array_sort(F.concat(*[confirmed(k) for k in KINDS]))
    maybe = F.concat(*[described(k, f"_maybe_{k}") for k in KINDS])
    examples = F.concat(example("email"), example("phone"))
    apart = F.crc32(F.coalesce("text", F.lit("")).cast("binary")) % 4 == 0
    return found.withColumns({"sure": sure, "maybe": maybe, "examples": examples, "apart": apart}).drop(*[f"_{x}_{k}" for x in ("sure", "maybe") for k in KINDS])


@dataclass(frozen=True)
class Split:
    """Go to ``low`` if the feature is at most ``at``, else to ``high``; both are splits or scores."""

    feature: int
    at: int
    low: Split | float
    high: Split | float


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> Split | float:
    best, total_g, total_w = (1e-6, None), gradient.sum(), weight.sum()
    for f in range(x.shape[1] if depth else 0):
        for at in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= at
            g, w = gradient[low].sum(), weight[low].sum()
            gain = g * g / (w + 1) + (total_g - g) ** 2 / (total_w - w + 1) - total_g**2 / (total_w + 1)
            if gain > best[0]:
                best = (gain, (f, int(at), low))
    if best[1] is None:
        return float(total_g / (total_w + 1))
    f, at, low = best[1]
    return Split(f, at, _grow(x[low], gradient[low], weight[low], depth - 1), _grow(x[~low], gradient[~low], weight[~low], depth - 1))


def _apply(tree: Split | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(x), tree)
    return np.where(x[:, tree.feature] <= tree.at, _apply(tree.low, x), _apply(tree.high, x))


def boost(x: np.ndarray, yes: np.ndarray, no: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.5) -> list[Split | float]:
    """Logistic gradient boosting over rows of features that occur ``yes`` times as hits and ``no`` times as misses."""
    score, grown = np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(x, yes * (1 - p) - no * p, (yes + no) * p * (1 - p), depth)
        grown.append(tree)
        score += rate * _apply(tree, x)
    return grown


def _as_column(tree: Split | float, span: Column) -> Column:
    if not isinstance(tree, Split):
        return F.lit(tree)
    return F.when(span[FEATURES[tree.feature]] <= tree.at, _as_column(tree.low, span)).otherwise(_as_column(tree.high, span))


def count_examples(candidates: DataFrame) -> DataFrame:
    """How many candidates with the same features are personal data (``yes``) and how many there are (``n``).

    Disguised candidates of a valid format are unknown, and left out.
    """
    known = F.transform("sure", lambda s: F.struct(s["start"], s["end"], s["kind"]))
    settled = F.filter("maybe", lambda s: (s["disguised"] == 0) | (s["valid"] == 0))
    labelled = F.concat(
        F.transform(settled, lambda s: F.struct(s.alias("s"), F.array_contains(known, F.struct(s["start"], s["end"], s["kind"])).alias("hit"))),
        F.transform("examples", lambda s: F.struct(s.alias("s"), F.lit(True).alias("hit"))),
    )
    rows = candidates.select("apart", F.explode(labelled).alias("c"))
    return rows.groupBy("apart", *[F.col(f"c.s.{f}").alias(f) for f in FEATURES]).agg(F.count_if("c.hit").alias("yes"), F.count("*").alias("n"))


def _limit(score: np.ndarray, yes: np.ndarray, n: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of all candidates are personal data."""
    good = [at for at in np.unique(score) if yes[score >= at].sum() >= precision * n[score >= at].sum()]
    return float(good[0]) - 1e-9 if good else math.inf


def fit_selector(candidates: DataFrame, precision: float = 0.9):
    """Learn which candidates are personal data; returns a function from a candidate to a condition.

    Whatever its score, a candidate with a wrong check digit or an impossible address part is none.
    Where the corpus confirms no span that could be rewritten in a disguise, the format alone decides on it.
    """
    table = count_examples(candidates).collect()  # bounded by the number of combinations of features
    if not table:
        return lambda span: (span["valid"] == 1) & (span["disguised"] == 1)
    x = np.array([[r[f] for f in FEATURES] for r in table])
    yes, n = (np.array([r[c] for r in table], float) for c in ("yes", "n"))
    apart = np.array([r["apart"] for r in table])
    learned = ~apart if yes[~apart].any() else np.ones(len(x), bool)
    trees = boost(x[learned], yes[learned], (n - yes)[learned])
    score = sum(_apply(t, x) for t in trees)
    limits = []
    for kind in range(len(KINDS)):
        for disguised in (0, 1):
            own = (x[:, 0] == kind) & (x[:, 1] == disguised)
            if disguised and not yes[own].any():
                limits.append(-math.inf)
                continue
            own &= apart if yes[own & apart].any() else True
            limits.append(_limit(score[own], yes[own], n[own], precision))

    def chosen(span: Column) -> Column:
        total = sum((_as_column(t, span) for t in trees[1:]), _as_column(trees[0], span))
        limit = F.element_at(F.array(*[F.lit(v) for v in limits]), 2 * span["kind"] + span["disguised"] + 1)
        return (span["valid"] == 1) & (total >= limit)

    return chosen


def select_spans(candidates: DataFrame, chosen) -> DataFrame:
    """Add ``spans``: the sure ones and the chosen candidates that touch none of them."""
    sure = F.col("sure")
    free = F.filter("maybe", lambda m: chosen(m) & ~F.exists(sure, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    extra = F.transform(free, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    return candidates.withColumn("spans", F.array_sort(F.concat(sure, extra)))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _count_of(kind: int) -> Column:
    # A function of two parameters would be given each span's position as the second.
    return F.size(F.filter("sure", lambda span: span["kind"] == kind)).cast("long")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Every document's personal data: e-mail and IP addresses, card and phone numbers.

    Returns ``doc_id``, the number of spans that the rules confirm for each
    kind (``n_email`` and so on), ``base_spans`` and ``spans``: those and all
    spans, as ``kind:start:end`` in code points, end exclusive, by start.
    A NULL text counts as empty and has none.
    """
    found = stored(find_candidates(documents.select("doc_id", "text")).drop("text"), "personal-data")
    spans = select_spans(found, fit_selector(found))
    counts = [_count_of(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return spans.select("doc_id", *counts, _listed("sure").alias("base_spans"), _listed("spans").alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Of overlapping spans the first names the replacement, which covers them
    all. ``n_chars``, if present, follows the new text; NULL texts stay NULL.
    """
    found = stored(find_candidates(documents.select("text")).select("sure", "maybe", "examples", "apart").where("size(maybe) + size(examples) > 0"), "personal-data")
    # The rows travel as one column, so that theirs cannot clash with the columns used here.
    marked = select_spans(find_candidates(documents.select(F.struct("*").alias("row"), "text")), fit_selector(found))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        fresh = F.concat(state["out"], between, F.element_at(names, span["kind"] + 1))
        inside = span["start"] < state["at"]
        return F.struct(F.when(inside, state["out"]).otherwise(fresh).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    done = F.aggregate("spans", start, cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    text = F.when(F.size("spans") > 0, done).otherwise(F.col("text")).alias("text")
    clean = marked.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in clean.columns else clean
