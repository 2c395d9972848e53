"""Resampling towards a target against plain Python on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from linkforge.llm.target_resampling import BUCKETS, resample_to_target

SCHEMA = "doc_id long, text string, score string, rank string"


def _features(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def _expected(texts, target, longest, percent):
    own = {i: _features(t, longest) for i, t in texts.items()}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for x in target for b in _features(x, longest)[1])
    all_s, all_t = s.total() + BUCKETS, t.total() + BUCKETS
    rows = {}
    for i, (_, f) in own.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in f) // max(len(f), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i, (n, _) in own.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[: percent * len(order) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize(("longest", "margin"), [(1, 0.001), (2, 0.0)])
def test_drawn_documents_equal_plain_python(spark, longest, margin):
    rng = random.Random(8)
    vocabulary = ["Éa", "Sun", "rain", "wind", "x9", "fog"]
    texts = {i: ", ".join(rng.choices(vocabulary[i % 3 :], k=rng.randint(15, 60))) for i in range(400)}
    texts |= {400: None, 401: "", 402: "?! ", 403: "sun " * 50_000, 404: texts[0], 405: texts[0]}
    target = ["sun and rain", "rain", None]
    docs = spark.createDataFrame([(i, t, "own", None) for i, t in texts.items()], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample_to_target(docs, wanted, percent=30, longest=longest, margin=margin).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == _expected(texts, target, longest, 30)


def test_repeated_rows_and_rows_without_an_id(spark):
    text = "one two three four " * 6
    rows = [(7, text, None, None)] * 50 + [(None, text, None, None)] * 50
    docs = spark.createDataFrame(rows, SCHEMA)
    found = resample_to_target(docs, docs, percent=25).collect()
    assert len(found) == 100 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 26))
    assert resample_to_target(docs.where("false"), docs).count() == 0
