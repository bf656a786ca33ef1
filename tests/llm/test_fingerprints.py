"""Document fingerprints against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from crashkit.llm import fingerprints

WORDS = [f"word{i}" for i in range(300)]
SCHEMA = "doc_id long, text string, bits int, id string"


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _table(spark, texts):
    return spark.createDataFrame([(k, t, 0, "x") for k, t in texts], SCHEMA)


def _hash(spark, pairs):
    rows = spark.createDataFrame(list(pairs), "a string, b string").select("a", "b", F.xxhash64("a", "b"))
    return {(a, b): h % 2**64 for a, b, h in rows.collect()}


def test_report_equals_brute_force(spark):
    rng = random.Random(2)
    texts = [(5, _text(rng, 40)), (2, None), (9, "Één  twee\n drie\tvier "), (3, _text(rng, 900)), (30, "one"), (11, ""), (12, _text(rng, 7)), (31, "ONE")]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_report(_table(spark, texts)).collect()}
    ordered = [(k, t or "") for k, t in sorted(texts)]
    edited = {}
    for (k, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        part = len(t) // 4
        edited[k] = t[: len(t) - part] + following[:part]

    def pairs(text):
        words = text.lower().split()
        return list(zip(words, [*words[1:], None])) or [(None, None)]

    hashes = _hash(spark, {p for _, t in ordered for p in pairs(t)} | {p for t in edited.values() for p in pairs(t)})

    def bits(text):
        votes = Counter()
        for a, b in pairs(text):
            for i in range(64):
                votes[i] += len((a or "") + (b or "")) * (1 if hashes[a, b] >> i & 1 else -1)
        return sum(1 << i for i in range(64) if votes[i] > 0)

    def alike(a, b):
        return 1 - (a ^ b).bit_count() / 64

    assert len(found) == len(texts)
    for (k, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        r = found[k]
        own, changed = bits(t), bits(edited[k])
        assert (r["n_chars"], r["edited_sha256"]) == (len(t), hashlib.sha256(edited[k].encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (f"{own:016x}", f"{changed:016x}")
        assert (r["near_edited"], r["near_next"]) == (alike(own, changed), alike(own, bits(following)))
    assert found[2]["near_group"] == found[11]["near_group"] == 2 and found[31]["near_group"] == 30


def test_repeated_rows_and_missing_ids(spark):
    rng = random.Random(3)
    a, b, c = (_text(rng, 50) for _ in range(3))
    rows = [(None, a), (None, a), (None, b), (1, c), (1, c), (1, a), (2, a)]
    found = fingerprints.fingerprint_report(_table(spark, rows)).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(k for k, _ in rows)
    assert len({r["fingerprint"] for r in found}) == 3
    after_last = next(r for r in found if r["doc_id"] == 2)
    first = min([a, b], key=lambda t: spark.range(1).select(F.xxhash64(F.lit(t))).first()[0])
    part = len(a) // 4
    assert after_last["edited_sha256"] == hashlib.sha256((a[: len(a) - part] + first[:part]).encode()).hexdigest()
    assert fingerprints.fingerprint_report(_table(spark, rows).limit(0)).count() == 0


def test_links_join_what_chains_connect(spark):
    """Dense groups, chains, and fingerprints just outside the radius."""
    rng = random.Random(4)
    points = {0, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(60):
            points.add(centre ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(6))))
    points = sorted(points)

    def groups(pairs):
        leader = {p: p for p in points}

        def find(p):
            while leader[p] != p:
                p = leader[p]
            return p

        for a, b in pairs:
            leader[find(a)] = find(b)
        members = {}
        for p in points:
            members.setdefault(find(p), set()).add(p)
        return {frozenset(m) for m in members.values()}

    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in points], "bits long")
    for radius in (1, 3, 4):
        want = groups((a, b) for a in points for b in points if a < b and (a ^ b).bit_count() <= radius)
        links = [(r["a"] % 2**64, r["b"] % 2**64) for r in fingerprints.link_near(table, radius).collect()]
        assert all((a ^ b).bit_count() <= radius for a, b in links)
        assert groups(links) == want
