"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, chats and credentials here are made up for these tests.
"""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cargoline.llm import chat_format, decontamination, language_id, quality, secrets, source_mix, stages
from cargoline.llm.language_model import ContextCounts, score_texts
from cargoline.llm.near_duplicates import _met, near_duplicates
from cargoline.llm.repeated_passages import repeated_passages
from cargoline.llm.secrets import ENCODINGS, encoding_of, redact_secrets, secret_spans
from cargoline.llm.storage import only_near
from cargoline.llm.vector_search import top_matches

DOCS = "doc_id long, text string, lang string, source string, n_chars long, text_size int"


def prose(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    out = {i: prose(rng, rng.choice([3, 20, 80, 300])) for i in range(60)}
    out[60] = out[2] = prose(rng, 120)
    for i in range(61, 75):
        out[i] = list(out[2])
        for _ in range(i % 5):
            out[i][rng.randrange(120)] = "edited"
    shared = prose(rng, 60)
    out[75], out[76] = prose(rng, 40) + shared, prose(rng, 9) + shared + prose(rng, 30)
    return {i: " ".join(w) for i, w in out.items()} | {77: "", 78: None, 79: " \n\t ", 80: "One two", 81: "one  TWO"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    langs = ["x", "y", None]
    rows = [(i, t, langs[i % 3], None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_shared_passages_are_found_whole(docs):
    found = {(r["doc_id"], r["start_word"], r["end_word"]) for r in repeated_passages(docs).where("doc_id in (75, 76)").collect()}
    assert found == {(75, 40, 100), (76, 9, 69)}


def test_language_model_base_is_exact_and_learning_helps(docs, texts):
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 4 > 0).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total = sum(seen.values())
    for i, words in tokens.items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["n_known"] == sum(seen[w] > 0 for w in words)
    # Ten letters and a space take 3.46 bits a byte if nothing is learned about words.
    assert rows[64]["bits_per_byte"] < 3.46 and all(r["score"] < 0 for r in rows.values())


def test_language_model_knows_word_order(spark):
    rng = random.Random(8)
    vocabulary = prose(rng, 40)
    follows = {w: rng.sample(vocabulary, 2) for w in vocabulary}

    def chain(n):
        out = [rng.choice(vocabulary)]
        while len(out) < n:
            out.append(rng.choice(follows[out[-1]]))
        return out

    rows = [(i, " ".join(chain(60))) for i in range(80)]
    held = chain(60)
    rows += [(100, " ".join(held)), (101, " ".join(rng.sample(held, 60)))]
    scores = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert scores[100] > scores[101] + 10


def test_context_counts_are_exact():
    rng = np.random.default_rng(9)
    keys = np.unique(rng.integers(-40, 40, 300) * 256 + rng.integers(0, 256, 300))
    n = rng.integers(1, 9, len(keys))
    asked = rng.integers(-45, 45, 500) * 256 + rng.integers(0, 256, 500)
    found = ContextCounts(keys, n).along(asked)
    for bits, counts in zip(range(8, -1, -1), found):
        assert counts.tolist() == [n[keys >> bits == q >> bits].sum() for q in asked]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    v = [[float(x) for x in row] for row in rng.normal(0, 0.3, (300, 8))]
    rows = [(i // 2 * 2 if i < 20 else i, x) for i, x in enumerate(v)] + [(900, None), (920, [math.nan] * 8), (940, [None] * 8)]
    got = {tuple(r) for r in top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()}
    ids, whole, expected = np.array([r[0] for r in rows[:300]]), np.floor(np.array(v) * 64), set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(int(ids[q]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert got == expected


@pytest.mark.parametrize("large", [4e7, 1e12])
def test_vector_search_is_exact_for_large_components(spark, large):
    rng = random.Random(int(large))
    rows = [(i, [rng.gauss(0, large if i % 7 == 0 else 1) for _ in range(6)], "x", 1) for i in range(150)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string, score int")
    got = {tuple(r) for r in top_matches(df, F.col("vec_id") % 20 == 0, k=5).collect()}
    whole, end = {r[0]: [math.floor(x * 64) for x in r[1]] for r in rows}, 2**63 - 1
    expected = set()
    for q in range(0, 150, 20):
        scores = {i: max(-end, min(end, sum(a * b for a, b in zip(whole[q], v)))) for i, v in whole.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    assert got == expected


def test_vector_search_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_matches(none, F.lit(True)).count() == 0


def test_chats_read_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> [\\INST]", "é 漢字 </s", "", None]
    rows = [(1, i, ("assistant", "odd] role%", None)[i % 3], t) for i, t in enumerate(texts)]
    chat = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert chat_format.read_turns(chat["text"]) == [(r[2] or "", r[3] or "") for r in rows]
    trained = [chat_format.unescape(chat["text"][s["start"] : s["end"]]) for s in chat["loss"]]
    assert trained == [texts[0], texts[3]]


def test_secrets_are_found_and_masked(spark):
    key, random_token = "AKIA" + "ABCDEFGH12345678", "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=64))
    text = f"é API_key: 'abc123x' and {key} or {'0f' * 13} then {random_token} password=short"
    df = spark.createDataFrame([(1, text), (2, None), (3, "plain words only")], "doc_id long, text string")
    found = {r[0]: [(s["kind"], text[s["start"] : s["end"]]) for s in r[1]] for r in df.select("doc_id", secret_spans(F.col("text"))).collect()}
    assert found == {1: [("assign", "API_key: 'abc123x"), ("access", key), ("hex", "0f" * 13), ("random", random_token)], 2: [], 3: []}
    masked = dict(redact_secrets(df).collect())
    assert masked[1] == "é [SECRET]' and [SECRET] or [SECRET] then [SECRET] password=short" and masked[3] == "plain words only"
    assert encoding_of(b"onlyletters") is None and encoding_of(b"12345678") is None


def test_random_keys_of_all_lengths_are_found_among_names():
    # Names and keys are made up for this test.
    parts = "get user order shipping address customer update status report index page module default value error message".split()
    rng = random.Random(11)
    names = lambda n: [rng.choice("_-/").join(rng.choices(parts, k=5)) + str(rng.randint(1, 2030)) for _ in range(n)]
    symbols = ENCODINGS["base64url"].decode()
    for others in (0, 9, 99):
        for length in (20, 24, 32, 40):
            keys = ["".join(rng.choices(symbols, k=length)) for _ in range(60)]
            texts = [" ".join([*names(others), key]) for key in keys]
            found = [[text[s["start"] : s["end"]] for s in spans if s["kind"] == "random"] for text, spans in zip(texts, secrets._spans(pa.array(texts)).to_pylist())]
            assert sum(key in f for key, f in zip(keys, found)) >= 54
            assert sum(len(set(f) - {key}) for key, f in zip(keys, found)) <= 1


def test_mix_meets_targets_and_never_exceeds_three_copies(docs):
    rows = source_mix.mix_sources(docs).collect()
    assert sorted(rows) == sorted(source_mix.mix_sources(docs).collect())
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for target, size in {(r["target"], r["source_size"]) for r in rows}:
        taken = sum(r["taken"] for r in rows if (r["target"], r["source_size"]) == (target, size))
        assert abs(taken - target) <= 2 * source_mix.BLOCK_WORDS and target <= 3 * size


def test_sainte_lague_deals_every_seat_by_highest_quotient():
    assert source_mix.sainte_lague(7, [53, 24, 23], [99] * 3) == [3, 2, 2]
    assert source_mix.sainte_lague(10, [5, 5], [2, 99]) == [2, 8]
    assert source_mix.capped_targets([100, 10], [1, 1]) == [80.0, 30.0]


def test_language_model_tells_alphabets_apart(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(prose(rng, 30, "abcdef" if i % 2 else "uvwxyz")), "ab" if i % 2 else "yz") for i in range(80)] + [(80, None, "ab"), (81, "12 34", "yz")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(df.where("doc_id < 60"))
    found = {r["doc_id"]: r["p"] for r in df.where("doc_id >= 60").select("doc_id", language_id.predict_language(F.col("text"), model).alias("p")).collect()}
    assert all(found[i]["lang"] == rows[i][2] and found[i]["accepted"] for i in range(60, 80))
    assert found[80]["lang"] == found[81]["lang"] == "und" and not found[81]["accepted"]


def test_quality_votes_tell_marked_up_noise_from_prose(spark):
    rng = random.Random(4)
    rows = [(i, (" " if i % 3 else "### ").join(prose(rng, 40))) for i in range(90)] + [(90, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int")
    model = quality.train_quality_model(df, labels)
    scores = dict(df.where("doc_id >= 60").select("doc_id", quality.quality_score(F.col("text"), model)).collect())
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(60, 90)) and scores[90] == 0


def test_benchmark_passages_are_found_and_paraphrases_need_the_answer(spark):
    rng = random.Random(6)
    item = prose(rng, 30)
    loose = [w if i % 3 or i > 24 else "other" for i, w in enumerate(item)]
    rows = {1: prose(rng, 50) + item, 2: loose + prose(rng, 50), 3: loose[:-1] + prose(rng, 50), 4: prose(rng, 200), 5: []} | {i: prose(rng, 60) for i in range(10, 200)}
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()] + [(6, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = df.select("doc_id", decontamination.leaked_passages(F.col("text"), decontamination.build_index(df, bench)).alias("l")).collect()
    assert {r["doc_id"]: [x["item_id"] for x in r["l"]] for r in found if r["l"]} == {1: [7], 2: [7]}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    for df in (near_duplicates(none), repeated_passages(none), source_mix.mix_sources(none), score_texts(none, F.lit(True)), stages.keep_known_languages(none), stages.mask_secrets(none), stages.draw_mix(none)):
        assert df.count() == 0


def test_stages_keep_the_columns_of_documents(docs):
    repeated = docs.unionByName(docs.where("doc_id < 3"))
    kept = stages.keep_one_of_each_group(repeated)
    assert kept.columns == docs.columns and kept.count() == near_duplicates(docs, min_percent=80).where("kept").count()


def test_copies_from_80_percent_on_leave_the_corpus(spark):
    rng = random.Random(12)
    pairs = [prose(rng, n) for n in [8] * 20 + [104] * 100]
    # One word more leaves 4 of 5 shingles; 22 more leave 100 of 122.
    rows = [(2 * i + k, " ".join(w + prose(rng, k * (1 if len(w) == 8 else 22)))) for i, w in enumerate(pairs) for k in (0, 1)]
    kept = stages.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2 * i for i in range(120)]


def test_large_families_of_copies_lose_no_link(spark, monkeypatch):
    # Copies of one text whose links mostly run through it, and others that are alike but not enough; small blocks.
    monkeypatch.setattr("cargoline.llm.near_duplicates.BLOCK_ROWS", 16)
    rng = random.Random(21)
    base = prose(rng, 160)

    def edited(n):
        words = list(base)
        for at in rng.sample(range(0, 160, 8), n):
            words[at] = f"edit{rng.random()}"
        return words

    rows = {i: edited(n) for i, n in enumerate([2, 3, 4, 5, 6] * 24)} | {500: base}
    sets = {i: {tuple(w[k : k + 5]) for k in range(156)} for i, w in rows.items()}
    group = {i: i for i in rows}
    links = [(a, b) for a in rows for b in rows if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(8):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(df).collect()} == group and len(set(group.values())) > 20


def test_a_pair_that_shares_many_buckets_is_reported_once():
    registers = [bytes(range(100)) * 2, bytes(range(99)) + b"x" + bytes(range(100)), bytes(200)]
    # Rows 1 and 2 share buckets 10, 20 and 30; row 3 joins the last.
    buckets = {10: (1, 2), 20: (1, 2), 30: (1, 2, 3)}
    members = [
        [{"row_id": r, "group": r, "block": 0, "registers": registers[r - 1], "earlier": [b for b in buckets if b < band and r in buckets[b]]} for r in rows]
        for band, rows in buckets.items()
    ]
    kind = pa.list_(pa.struct({"row_id": pa.int64(), "group": pa.int64(), "block": pa.int64(), "registers": pa.binary(), "earlier": pa.list_(pa.int64())}))
    found = [r for b in _met(0.85)(iter([pa.record_batch([pa.array(members, kind)], names=["members"])])) for r in b.to_pylist()]
    assert found == [{"a": 1, "b": 2}]


def test_row_filter_keeps_all_wanted_rows(spark):
    wanted = spark.range(0, 5000, 7)
    near = only_near(spark.range(5000).withColumn("x", F.col("id") * 2), "id", wanted)
    found = {r["id"] for r in near.collect()}
    assert near.columns == ["id", "x"] and set(range(0, 5000, 7)) <= found and len(found) < 800
    assert only_near(spark.range(9), "id", wanted.where("false")).count() == 0


def test_copies_are_found_among_repeated_words_and_in_parts(spark, monkeypatch):
    # Every text repeats words of its passage, or an excerpt of it, before the full copy.
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 8)
    rng = random.Random(31)
    items = {i: prose(rng, rng.choice([12, 30, 59, 90]), "abcdefghijklmnop") for i in range(30)}
    rows = {}
    for i, words in items.items():
        lure = [rng.choice(words)] * 40 if i % 2 else words[5:37]
        rows[i] = prose(rng, 70) + lure + prose(rng, 150) + words + prose(rng, 50)
        loose = list(words)
        for at in rng.sample(range(len(words) - 5), len(words) // 5):
            loose[at] = "other"
        rows[100 + i] = prose(rng, 40) + loose + prose(rng, 60)
        rows[200 + i] = prose(rng, 300, "abcdefghijklmnop")
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = df.select("doc_id", decontamination.leaked_passages(F.col("text"), decontamination.build_index(df, bench)).alias("l")).collect()
    assert {r["doc_id"]: [x["item_id"] for x in r["l"]] for r in found if r["l"]} == {k + i: [i] for i in items for k in (0, 100)}
    assert decontamination.build_index(df, bench.where("false")) == []


def test_stages_handle_null_ids_missing_languages_and_clashing_names(spark):
    rng = random.Random(41)
    texts = [" ".join(prose(rng, 60)) for _ in range(40)]
    rows = [(i if i % 4 else None, t, None, None, 0, 1, 2, 3) for i, t in enumerate([*texts, texts[0], "12 34", None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, passes int, copy int")
    known = stages.keep_known_languages(df)
    assert known.count() == 41
    mixed = stages.draw_mix(known)
    assert sorted(mixed.columns) == sorted(df.columns) and {r["size"] for r in mixed.collect()} == {1}
    # One source takes its whole size once, the rows without an id included.
    assert sum(len(r["text"].split()) for r in mixed.collect()) == 41 * 60
    assert sorted(stages.draw_mix(known).collect(), key=str) == sorted(mixed.collect(), key=str)


def most_memory(work) -> int:
    """The most bytes that numpy and Python hold at once in this process while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_latent_space_takes_few_matrices_in_the_driver(spark):
    rng = random.Random(15)
    df = spark.createDataFrame([(" ".join(prose(rng, 60)),) for _ in range(120)], "text string")
    vocabulary = decontamination._vocabulary(df)
    size = len(vocabulary) * (decontamination.DIMENSIONS + decontamination.OVERSAMPLE) * 8
    assert most_memory(lambda: decontamination._randomised_svd(df, 1, vocabulary, np.ones(len(vocabulary)))) < 4.5 * size


def test_masking_copies_no_clean_text(monkeypatch):
    monkeypatch.setattr(secrets, "SLICE_BYTES", 1 << 14)
    key = "AKIA" + "ABCDEFGH12345678"  # made up for this test
    clean = " ".join(prose(random.Random(17), 200))
    column, found = pa.array([clean] * 5000 + [f"{key} é {key}", None]), []
    assert most_memory(lambda: found.append(secrets._redacted(column, "[SECRET]"))) < column.nbytes / 2
    assert found[0].null_count == 5001 and found[0][5000].as_py() == "[SECRET] é [SECRET]"


def test_overlapping_secrets_are_masked_once_each(spark):
    # Made up for this test: the first two values hold an access key and a long hexadecimal run, which overlap them.
    texts = ["token=x.AKIA" + "A" * 20 + " end", "secret: " + "0f" * 14 + ".z, then", "password=abcdefg"]
    masked = redact_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert dict(masked.collect()) == {0: "[SECRET] end", 1: "[SECRET], then", 2: "[SECRET]"}
