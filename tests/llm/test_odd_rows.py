"""Operators that return documents keep good rows whole, whatever their ids and the names of extra columns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.test_operators import sentence
from tickerlake.llm import mixing, near_duplicates, personal_data, quality, toxicity

#: Names that steps inside the operators use, or that look as if they did.
CLASHING = ["row", "key", "spans", "sure", "maybe", "copies", "class", "n", "_row", "_id", "_copy", "_copies", "_rejected", "size"]


def with_clashing_columns(df):
    return df.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING])


def assert_untouched(df) -> list:
    rows = df.collect()
    assert df.columns[-len(CLASHING) :] == CLASHING
    assert all(row[name] == f"own {name}" for row in rows for name in CLASHING)
    return rows


def test_each_row_is_judged_by_its_own_text(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(None, good, "h"), (None, "bad", "h"), (1, good, "h"), (1, None, "h"), (2, good + " x", None)]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = assert_untouched(quality.keep_good_documents(docs))
    assert sorted(map(str, (r.doc_id for r in kept))) == ["1", "2", "None"]
    assert all(r.text.startswith("word0") for r in kept)


def test_redaction_and_deduplication_keep_extra_columns(spark):
    rng = random.Random(3)
    text = " ".join(sentence(rng, 50))
    # Made up for the test.
    docs = with_clashing_columns(spark.createDataFrame([(1, f"{text} a@example.com"), (2, text), (None, None)], "doc_id long, text string"))
    assert {r.text for r in assert_untouched(personal_data.redact(docs))} == {f"{text} [EMAIL]", text, None}
    assert sorted(str(r.doc_id) for r in assert_untouched(near_duplicates.keep_one_of_each_class(docs))) == ["1", "None"]


def test_the_mix_repeats_whole_rows(spark):
    rows = [(i % 7 or None, f"{'word ' * (20 + i)}", "ab"[i % 2]) for i in range(60)]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mixed = assert_untouched(mixing.repeat_by_mix(docs))
    words = sum(len(text.split()) for _, text, _ in rows)
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * words) <= 2 * 80
    assert all((r.doc_id, r.text, r.source) in rows for r in mixed)


def test_each_kind_of_personal_data_is_counted(spark):
    # Made up for the test.
    email, ip, card, phone = "x.y@mail.example.com", "62.108.191.174", "4934511591368476", "+1 (786) 555-0259"
    rows = [(0, f"{email} or {email}, {ip}"), (1, f"{phone}; {card}; {phone}; {phone}"), (2, email), (3, ""), (4, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found}
    assert counts == {0: (2, 1, 0, 0), 1: (0, 0, 1, 3), 2: (1, 0, 0, 0), 3: (0,) * 4, 4: (0,) * 4}
    for r in found:
        assert [r.base_spans.count(k) for k in personal_data.KINDS] == list(counts[r.doc_id])


def test_without_labels_every_text_scores_a_half(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert [(r.doc_id, r.score) for r in sorted(scored)] == [(1, 0.5), (2, 0.5)]


def test_documents_without_an_id_find_their_class(spark):
    rng = random.Random(12)
    text, other = sentence(rng, 80), sentence(rng, 80)
    near = [*text[:40], "changed", *text[41:]]
    rows = [(3, text), (None, near), (None, other), (None, [*other, "more"]), (8, ["few", "words"])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in near_duplicates.similar_classes(docs).collect()]
    assert sorted(found, key=str) == sorted([(3, 3), (None, 3), (None, None), (None, None), (8, 8)], key=str)


def test_groups_of_near_copies_that_quote_one_passage_equal_brute_force(spark):
    rng = random.Random(13)
    passage, rows = sentence(rng, 30), []
    for group in range(12):
        text = [*sentence(rng, 30 + 12 * group), *passage, *sentence(rng, 40)]
        for _ in range(25):
            copy = [w if rng.random() > 0.001 * group * rng.random() * 4 else "x" * rng.randint(1, 9) for w in text]
            rows.append(copy[: rng.randint(len(copy) - 9, len(copy))])
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in rows]
    own = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if own[i] != own[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(own[i], own[j]), min(own[i], own[j])
                own = [new if v == old else v for v in own]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.similar_classes(docs).collect()}
    assert [found[i] for i in range(len(rows))] == own and 12 <= len(set(own)) < len(rows)


def test_disguised_personal_data_is_learned_from_rewritten_spans(spark):
    # Made up for the test: two confirmed spans, a price that looks like a host, and an address nobody has confirmed.
    rows = [(1, "mail x.y@example.com or +44 20 7946 0958"), (2, "ten (at) 3.50 each"), (3, "jo [at] example.org")]
    found = personal_data.find_candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    learned = personal_data.count_examples(found).where("disguised = 1").collect()
    kind = personal_data.KINDS.index
    assert sorted((r.kind, r.valid, r.yes, r.n) for r in learned) == [(kind("email"), 0, 0, 1), (kind("email"), 1, 1, 1), (kind("phone"), 1, 1, 1)]
