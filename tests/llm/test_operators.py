"""Each operator on small rows built here, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import (
    archives,
    jobs,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_lines,
    sharding,
    tokens,
    toxicity,
    vector_duplicates,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = sentence(rng, 300)
    near = [*base[:100], "changed", *base[101:]]
    odd = [None, "", " \n\t ", "one", "one two three four", "x" * 200_000, " ".join(base), " ".join(base), "  ".join(near).upper()]
    return odd + [" ".join(sentence(rng, rng.randint(1, 400))) for _ in range(40)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_gapless_and_nearly_equal(documents, texts, nothing):
    rows = sharding.shard_documents(documents.unionByName(documents.limit(1)), 4).collect()
    assert len(rows) == len(texts) + 1
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert all(abs(sum(r.size for r in rows if r.shard == s) - total / 4) <= largest for s in range(4))
    assert sharding.shard_documents(nothing).count() == 0


def test_archives_return_every_page_whatever_the_ranges(spark, tmp_path):
    noise = np.random.default_rng(2).integers(32, 0x2FF, 60_000)
    big = "".join(map(chr, noise))
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", None), (4, "http://d", "short"), (5, "http://e", "short"), (6, "é\r\n", big)]
    files = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    for size in (997, 1 << 22):
        rows = {r.record_id: r for r in archives.read_archives(files, size).collect()}
        assert len(rows) == len(pages)
        for i, _, html in pages:
            r, data = rows[f"urn:page:{i}"], (html or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
            assert r.refers_to == ("urn:page:6" if i in (1, 2) else None)
            assert r.payload is None if i in (1, 2) else bytes(r.payload) == data
    assert archives.find_archives(spark, f"{tmp_path}/w").count() == files.count()


def test_measures_of_a_text():
    assert quality.measure_text("a b c a b c\na b\n\na b\n# é") == (12, 12, 1, 1, 8)
    assert quality.measure_text("") == (0, 0, 0, 0, 0)


def test_symbols_are_forgiven_on_a_good_host_only(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i}#" for i in range(60))
    rows = [(i, plain, "en", "good", 0) for i in range(600)] + [(600, noisy, "en", "good", 0)]
    rows += [(700 + i, noisy if i % 2 else plain, "en", "bad", 0) for i in range(600)] + [(2000, None, "en", None, 0)]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(rows, SCHEMA), tolerated=0.05).collect()}
    assert kept[600] and kept[700] and not kept[701] and not kept[2000]


def test_personal_data_is_found_also_next_to_other_numbers(spark):
    # Made up for the test.
    card, ip = "4934511591368476", "62.108.191.174"
    rows = [(i, f"é call +1 (786) 555-0259 now, {card} or x.y@mail.example.com at {ip}") for i in range(30)]
    rows += [(90, f"pay {card} {ip} now"), (91, None), (92, "1.2.3.400 and 12 34 " + "7" * 5000)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].base_spans == "phone:7:24,card:30:46,email:50:70,ip:74:88"
    assert f"card:4:{4 + len(card)}" in found[90].spans and found[90].n_card == 0
    assert found[91].spans == found[92].spans == ""
    clean = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "é call [PHONE] now, [CARD] or [EMAIL] at [IP]" and clean[91] is None


@pytest.mark.parametrize("plain", [0, 5])
def test_personal_data_is_found_in_forms_that_no_plain_rule_matches(spark, plain):
    # Made up for the test.
    rows = [(i, "ask jo.doe [at] example.com. Or call (786) 555-0259 now") for i in range(30)]
    rows += [(40 + i, "call +1 (786) 555-0259 or x@example.com") for i in range(plain)]
    rows += [(90, "al(at)mail [dot] example [dot] org"), (91, "ten (at) 3.50 each, see (1998) 1023-1034")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[0].spans == "email:4:27,phone:37:51" and found[0].base_spans == found[91].spans == ""
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert (clean[0], clean[90], clean[91]) == ("ask [EMAIL]. Or call [PHONE] now", "[EMAIL]", rows[-1][1])


def test_near_duplicates_equal_brute_force(documents, texts, nothing):
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    own = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                old, new = max(own[i], own[j]), min(own[i], own[j])
                own = {k: new if v == old else v for k, v in own.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_classes(documents).collect()}
    assert found == {i: (len(sets[i]), own[i]) for i in sets}
    assert own[7] == own[8] == 6
    assert near_duplicates.similar_classes(nothing).count() == 0


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(sentence(rng, 60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (7, c), (2, d), (9, None), (9, None)]
    kept = near_duplicates.keep_one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (7, c), (2, d), (9, None), (9, None)], key=str)


def test_tokens_equal_the_library(documents, texts):
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    for r in tokens.encode_documents(documents, jobs.word_tokenizer(), lexicon_size=50).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_lexicon_finds_its_words_alone(tmp_path):
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "ab", "tested", "rested", "été", "best"])}
    tokens.Lexicon.compile(words).save(f"{tmp_path}/l.npy")
    lexicon = tokens.Lexicon.load(f"{tmp_path}/l.npy")
    found = lexicon.find([*words, b"abc", b"test", b"", b"zz"])
    assert [lexicon.ids[lexicon.offsets[n] : lexicon.offsets[n + 1]].tolist() for n in found[:6]] == list(words.values())
    assert (found[6:] == -1).all()


def test_memory_of_token_tasks_does_not_grow_with_rare_words(tmp_path, monkeypatch):
    def batches(n_texts):
        for i in range(n_texts):
            words = [b"%08d" % w for w in range(10_000 * i, 10_000 * (i + 1))]
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([b" ".join([*words, *[b"the"] * 100])])], ["doc_id", "text"])

    def peak_mb(task, rows):
        tracemalloc.start()
        out = [r for b in task(rows) for r in b.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1] / 1e6
        tracemalloc.stop()
        return out, peak

    found, peak = peak_mb(tokens._frequent(2e-6), (b.select(["text"]) for b in batches(60)))
    assert {r["word"]: r["n"] for r in found}[b"the"] == 6_000
    assert peak < 50

    monkeypatch.setattr(tokens.SparkFiles, "get", lambda path: path)
    tokens.Lexicon.compile({b"the": [1]}).save(f"{tmp_path}/l.npy")
    whole = pa.Table.from_batches(batches(25)).combine_chunks().to_batches()
    found, peak = peak_mb(tokens._encode(f"{tmp_path}/l.npy", jobs.word_tokenizer()), whole)
    assert [r["doc_id"] for r in found] == list(range(25))
    assert peak < 50


def test_mix_comes_near_its_targets(documents, nothing):
    rows = mixing.mix_sources(documents).collect()
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
    assert all(r.taken <= 2 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(documents).collect())
    assert mixing.mix_sources(nothing).count() == 0


def test_toxic_words_are_learned(spark):
    rng = random.Random(4)
    rows = [(i, " ".join([*sentence(rng, 40), *(["vilest"] if i % 4 == 0 else [])]), "en", "a", 0) for i in range(800)] + [(900, None, None, None, 0)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), labels, F.col("doc_id") % 5 == 0).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 800]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    assert len(scored) == 801 and all(0 <= r.score <= 1 for r in scored)


def test_repeated_lines_keep_the_earliest(spark):
    line = "a line of just six words"
    rows = [(1, f"é\n{line}\nend"), (2, f"{line.upper()}\nshort\n{line}"), (3, "short"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, repeated_lines.repeated_lines(docs).collect()))
    assert found == [(2, 0, 24, 6, 1, 2), (2, 31, 55, 6, 1, 2)]
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()} == {1: rows[0][1], 2: "short\n", 3: "short", 4: None}


def test_repeated_passages_are_found_wherever_they_start(spark):
    rng = random.Random(7)
    words = lambda n: " ".join(sentence(rng, n))
    passage = sentence(rng, 60)
    rows = [(1, f"é {words(70)} {' '.join(passage)} {words(30)}"), (2, f"éé {words(9)}  {' '.join(passage).upper()} {words(90)}")]
    rows += [(3, words(20) + "\n" + "\n".join(" ".join(passage[i : i + 3]) for i in range(0, 60, 3)) + "\n" + words(5)), (4, None), (5, words(200))]
    found = repeated_lines.repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert sorted((r.doc_id, r.n_words, r.kept_doc_id) for r in found) == [(2, 60, 1), (3, 60, 1)]
    for r in found:
        assert texts[r.doc_id][r.start : r.end].lower().split() == passage
        assert texts[1][r.kept_start :].split()[:60] == passage


def test_passages_of_edited_copies_are_those_of_a_comparison_of_all_windows(spark):
    rng = random.Random(11)
    size, base, texts = repeated_lines.PASSAGE, sentence(rng, 300), {}
    for i in range(12):
        copy = list(base[rng.randint(0, 60) :])
        for at in rng.sample(range(len(copy)), i % 4):
            copy[at] = f"edit{i}"
        texts[i] = copy + base[:90] * (i % 3)
    first, expected = {}, []
    for i, words in texts.items():
        for at in range(len(words) - size + 1):
            kept, begin = first.setdefault(tuple(words[at : at + size]), (i, at))
            if kept != i or at >= begin + size:
                expected.append((i, kept, at - begin, at))
    found = set()
    for r in repeated_lines.repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")).collect():
        at, begin = " ".join(texts[r.doc_id])[: r.start].count(" "), " ".join(texts[r.kept_doc_id])[: r.kept_start].count(" ")
        assert " ".join(texts[r.doc_id])[r.start : r.end].split() == texts[r.kept_doc_id][begin : begin + r.n_words]
        found |= {(r.doc_id, r.kept_doc_id, at - begin, at + k) for k in range(r.n_words - size + 1)}
    assert found == set(expected)


def test_copies_are_not_compared_window_by_window(spark, monkeypatch):
    text, rows, stored = " ".join(sentence(random.Random(12), 400)), [], repeated_lines.stored

    def counted(df, *place):
        rows.append((out := stored(df, *place)).count())
        return out

    monkeypatch.setattr(repeated_lines, "stored", counted)
    found = repeated_lines.repeated_passages(spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string"))
    assert [(r.n_words, r.kept_doc_id) for r in found.collect()] == [(400, 0)] * 49
    assert sum(rows) < 50 * 400 / 2


def test_ngrams_leave_a_task_in_small_batches():
    rng = random.Random(13)
    texts = [" ".join(sentence(rng, 1000)).encode() for _ in range(600)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(600)), "text": texts})
    whole = list(near_duplicates._full_sets(5)(iter([batch])))
    assert max(len(b.column("grams").flatten()) for b in whole) < 110_000
    expected = [g.view(np.int64).tolist() for g in near_duplicates.ngram_sets(texts, 5)]
    assert [g for b in whole for g in b.column("grams").to_pylist()] == expected


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([centres, centres[:20] + rng.normal(scale=0.05, size=(20, 16)), centres[:1] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [None] * 16)]
    found = {r.vec_id: r for r in vector_duplicates.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= linked).all() and got.sum() >= 0.9 * linked.sum()
    assert found[80].component_id == 0 and all(found[i].n_links == 0 and found[i].kept for i in range(90, 94))


@pytest.mark.parametrize("cosine", [0.99, 0.88])
def test_links_inside_a_large_group_are_found(spark, cosine):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 64))
    x[::3] = rng.normal(size=64) + x[::3] * np.sqrt(1 / cosine - 1)  # a third of all rows, with about this cosine
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_duplicates.similar_vectors(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i] for i in range(len(x))])
    assert (got <= linked).all() and got.sum() >= 0.9 * linked.sum() > 0


def test_copies_of_one_vector_are_all_linked(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(50)], "vec_id long, embedding array<double>")
    found = vector_duplicates.similar_vectors(rows).collect()
    assert all(r.n_links == 49 and r.component_id == 0 for r in found)


def test_tokenizer_folder_comes_from_the_environment():
    assert jobs.word_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
