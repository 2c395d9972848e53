"""Text and vector operators against plain Python on small rows made up for the tests."""

import hashlib
import math
import operator
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkforge.llm import ngram_join, packing, tables
from linkforge.llm.fingerprints import compare_with_edits
from linkforge.llm.importance import resample_by_importance
from linkforge.llm.language import identify_languages, train_language_model
from linkforge.llm.mixing import mix_sources
from linkforge.llm.ngram_join import least_matches, similar_classes, without_near_copies
from linkforge.llm.path_dedup import remove_repeated_passages
from linkforge.llm.suffix_dedup import remove_repeated_bytes
from linkforge.llm.tables import maybe_among
from linkforge.llm.toxicity import score_toxicity, train_toxicity_model
from linkforge.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, text string, source string, gram long, rest string"


def _texts():
    rng = random.Random(3)
    vocabulary = [f"{a}{b}é" for a in "abcdefgh" for b in "ijklmnop"]
    base = [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 40, 120, 400)]
    near = base[2].split()
    near[60] = "changed"
    return [
        *base, base[2], " ".join(near), base[3][:900] + "\n" + base[1], base[1] + "\t" + base[1],
        "x" * 500, "ab" * 300, "", None, " \n ", "one", rng.choice(base) * 2, "word, " * 90,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 7, "own") for i, t in enumerate(_texts())]
    rows += [rows[1], (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _without_repeats(tokens, size):
    """Kept tokens of each document by a set of the windows seen so far."""
    seen, kept = set(), {}
    for i, words in enumerate(tokens):
        gone = [False] * len(words)
        for p in range(len(words) - size + 1):
            window = tuple(words[p : p + size])
            if window in seen:
                gone[p : p + size] = [True] * size
            seen.add(window)
        kept[i] = [w for w, g in zip(words, gone, strict=True) if not g]
    return kept


def test_repeated_bytes(docs, empty):
    expected = _without_repeats([(t or "").encode() for t in _texts()], 100)
    found = remove_repeated_bytes(docs)
    assert found.columns == [*docs.columns, "n_bytes", "n_removed", "n_spans"]
    rows = [r for r in found.collect() if r["doc_id"] is not None]
    assert len(rows) == len(_texts()) + 1
    for r in rows:
        assert bytes(r["text"]) == bytes(expected[r["doc_id"]])
        assert r["n_removed"] == r["n_bytes"] - len(r["text"]) and (r["n_spans"] > 0) == (r["n_removed"] > 0)
    assert remove_repeated_bytes(empty).count() == 0


def test_repeated_passages(docs, empty):
    expected = _without_repeats([re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in _texts()], 20)
    for r in remove_repeated_passages(docs).where("doc_id is not null").collect():
        assert r["text"] == " ".join(expected[r["doc_id"]]), r["doc_id"]
    assert remove_repeated_passages(empty).count() == 0


def test_passages_are_cut_without_touching_other_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    texts = ["def f():\n\treturn 1\n", f"a\n\n{passage}\n\nb  c\n", f"\td\n{passage}\r\n e", passage, " \n", "", f"f  {passage} "]
    cut = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep_spacing=True)
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert left == {0: texts[0], 1: texts[1], 2: "\td\ne", 3: "", 4: " \n", 5: "", 6: "f  "}


def test_similar_documents(docs, empty):
    shingles = {}
    for i, t in enumerate(_texts()):
        w = (t or "").split()
        shingles[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    group = {i: i for i in shingles}
    for a in shingles:
        for b in range(a):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    named = docs.where("doc_id is not null")
    assert {r["doc"]: r["class_id"] for r in similar_classes(named).collect()} == group
    assert sorted(r["doc_id"] for r in without_near_copies(named).collect()) == sorted(set(group.values()))
    assert similar_classes(empty).count() == 0


def test_similar_pairs_within_a_template_group(spark):
    rng = random.Random(7)
    # Made-up texts: all share a template and are about 0.74 alike, but each pair has six edits in common and is above 0.8.
    template = [f"w{i}" for i in range(1204)]
    texts = []
    for pair in range(200):
        places = rng.sample(range(10, 1190, 6), 30)
        for own in (places[6:18], places[18:]):
            words = template.copy()
            for k in (*places[:6], *own):
                words[k] = f"edit{pair}" if k in places[:6] else f"own{len(texts)}"
            texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = {(a, b) for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert alike == {(i, i + 1) for i in range(0, 400, 2)}
    found = similar_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(400)}


def test_links_count_all_similar_texts(spark, monkeypatch):
    # Small tiles, so that the class spreads over several blocks.
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 100_000)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in range(0, 200, 2)]
    rows = [*enumerate(texts), (100, texts[0]), (101, "something else")]
    found = similar_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc"]: r["links"] for r in found} == {i: 99 if i < 101 else 0 for i in range(102)}


def test_near_copies_of_documents_with_null_or_equal_ids(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["sun", "rain", "wind", "snow", "fog"], k=30)) for _ in range(6)]
    rows = [(None, t) for t in texts[:3]] + [(5, t) for t in texts[3:]] + [(6, texts[0]), (7, texts[5] + " end")]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted((i or 0, t) for i, t in rows[:6])


def test_pruning_needs_more_matches_for_more_values():
    needed = list(least_matches(0.8).items())
    assert all(a[1] < b[1] <= b[0] * 0.8 for a, b in zip(needed, needed[1:]))


def test_fingerprints(docs, empty):
    rows = {r["doc_id"]: r for r in compare_with_edits(docs.where("doc_id is not null")).collect()}
    texts = [t or "" for t in _texts()]
    for i, t in enumerate(texts):
        n = len(t) // 4
        edited = t[: len(t) - n] + texts[(i + 1) % len(texts)][:n]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1 and rows[i]["n_chars"] == len(t)
    assert rows[2]["fingerprint"] == rows[4]["fingerprint"] and rows[4]["near_next"] > 0.7
    assert compare_with_edits(empty).count() == 0


def test_mix_reads_every_document_and_meets_its_weights(spark, empty):
    rows = [(i, "a b c d", "big" if i % 10 else "small") for i in range(4000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), passes=2.5)
    shares = {r["source"]: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.max("mix_weight").alias("w")).collect()}
    assert mixed.select("doc_id").distinct().count() == 4000
    assert shares["small"]["n"] == 1000 and shares["big"]["n"] == 3600
    assert abs(shares["small"]["w"] - 1000 / 4600) < 1e-6
    assert mix_sources(empty).count() == 0


def test_a_mix_without_ids_keeps_to_its_budget(spark):
    rows = [(None, f"{i} b c d", "one") for i in range(1000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), budget=1000)
    assert abs(4 * mixed.count() - 1000) <= 4
    assert mixed.select("text").distinct().count() == mixed.count()


def test_packing_plan_places_every_piece_once():
    rng = random.Random(5)
    counts = {k: rng.randint(1, 40) for k in rng.sample(range(1, 65), 30)}
    filled = {}
    for length, first, pieces, sequence, each, offset in packing.packing_plan(counts, 64):
        for r in range(pieces):
            at = offset + r % each * length
            filled.setdefault(sequence + r // each, []).append((at, at + length))
    assert sum(map(len, filled.values())) == sum(counts.values())
    for spans in filled.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 64
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_packed_documents_match_the_tokenizer(docs, empty):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    texts = _texts()
    pieces = packing.pack_documents(docs, path, length=128).collect()
    for i, text in enumerate(texts):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = {(r["start"], r["length"], r["ids_crc32"]) for r in pieces if r["doc_id"] == i}
        assert own == {(s, len(ids[s : s + 128]), zlib.crc32(ids[s : s + 128].tobytes())) for s in range(0, len(ids), 128)}
    assert packing.pack_documents(empty, path).count() == 0


def test_texts_that_spell_out_a_special_token(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    token = next(iter(model.get_added_tokens_decoder().values())).content
    texts = ["before", token, f"one{token}two, {token}", "after é", "", f"{token} " * 3, token[:-1]]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    expected = {
        i: zlib.crc32(np.array([*model.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes())
        for i, t in enumerate(texts)
    }
    assert {r["doc_id"]: r["ids_crc32"] for r in pieces.collect()} == expected


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 20)).astype("float32")
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [1.0]), (None, vectors[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    found = nearest_vectors(df, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [(r["vec_id"], r["score"]) for r in found if r["query_id"] == q] == [(i, scores[i]) for i in best]
    assert nearest_vectors(df.where("false"), F.lit(True)).count() == 0


def test_nearest_vectors_with_very_large_components(spark):
    rng = random.Random(4)
    vectors = [[rng.uniform(-1, 1) * 10 ** rng.choice([0, 0, 3, 6, 8, 12]) for _ in range(12)] for _ in range(150)]
    vectors += [[0.0] * 12, [1e300] + [0.0] * 11, [-1e300] + [1.0] * 11]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[math.floor(1024 * x) for x in v] for v in vectors]
    found = {}
    for r in nearest_vectors(df, F.lit(True)).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q, own in enumerate(whole):
        scores = [min(max(sum(map(operator.mul, own, v)), -(2**63)), 2**63 - 1) for v in whole]
        best = sorted((i for i in range(len(whole)) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert found[q] == [(i, scores[i]) for i in best]


def _sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(n)]


def test_languages(spark, docs):
    first, second = _sentences(["the", "and", "house", "water"], 60, 1), _sentences(["das", "und", "haus", "wasser"], 60, 2)
    labelled = spark.createDataFrame([(t, "en") for t in first] + [(t, "de") for t in second], "text string, lang string")
    model = train_language_model(labelled)
    asked = [(1, "The houses and the waters"), (2, "Das und Wasserhaus"), (3, None), (4, "12 !!"), (5, "")]
    found = identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und", "und"]
    untrained = train_language_model(labelled.where("false"))
    assert {r["lang_pred"] for r in identify_languages(docs, untrained).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Made-up texts: two in Dutch among 2,000 in English.
    rows = [(t, "en") for t in _sentences(["the", "and", "house", "water", "green", "river"], 2000, 1)]
    rows += [(t, "nl") for t in _sentences(["het", "een", "huis", "groen"], 2, 2)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), documents=50)
    asked = [(1, "Het huis een groen"), (2, "The green river and the water")]
    found = identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "nl", 2: "en"}


def test_toxicity_names_the_sentence(spark):
    # Harmless words stand in for insults in these made-up documents.
    clean = [" ".join(_sentences(["calm", "rain", "field", "stone"], 5, i)) for i in range(200)]
    toxic = [t + " You grumblefish here." for t in clean[:60]]
    labelled = spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic], "text string, toxic int")
    model = train_toxicity_model(labelled)
    asked = [(1, "Calm rain. Such grumblefishes! Stone."), (2, "Calm rain. Stone."), (3, None), (4, "")]
    rows = score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert [r["predicted"] for r in rows] == [1, 0, 0, 0]
    assert rows[0]["toxic_sentences"] == ["Such grumblefishes!"]


def test_resampling_prefers_texts_like_the_target(spark, docs, empty):
    good, bad = _sentences(["calm", "rain", "field"], 100, 1), _sentences(["zzz", "qqq", "xxx"], 100, 2)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    drawn = resample_by_importance(rows, rows.where("doc_id < 50"))
    assert drawn.where("drawn").count() == 100 and drawn.where("drawn and doc_id < 100").count() >= 98
    assert resample_by_importance(docs, docs).count() == docs.count()
    assert resample_by_importance(empty, empty).count() == 0


def test_the_filter_before_a_join_loses_no_partner(spark, monkeypatch):
    rows = spark.range(2_000).selectExpr("id", "if(id % 7 = 0, null, id) as other")
    kept = rows.where("id % 10 = 3")
    among = {r["id"] for r in maybe_among(rows, kept, "id", "other").collect()}
    absent = {r["id"] for r in maybe_among(rows, kept, "id", "other", absent=True).collect()}
    assert set(range(3, 2_000, 10)) <= among and len(among) < 250
    assert not among & absent and len(among | absent) == 2_000
    monkeypatch.setattr(tables, "FILTER_WORDS", 1)  # far more keys than bits
    assert set(range(3, 2_000, 10)) <= {r["id"] for r in maybe_among(rows, kept, "id", "other").collect()}
    assert maybe_among(rows, kept.where("false"), "id").count() == 0


def test_python_takes_texts_in_small_batches_while_a_step_is_written(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(0, 8000, 1, 1).select(F.repeat(F.lit("word "), 600).alias("text"))
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    rows = tables.stored(texts.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r["n"] for r in rows) == 8000
    assert max(r["size"] for r in rows) < 5 << 20
    assert spark.conf.get(setting) == before
