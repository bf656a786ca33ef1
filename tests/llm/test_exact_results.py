"""Whole results of corpus operators against brute force, and the pipeline stage
by stage. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from crashkit.llm import decontamination, packing, quality, sharding, simhash, tokens
from crashkit.llm.stored import stored, stored_meanwhile
from crashkit.operators.components import connected_components

WORDS = [f"term{i}" for i in range(500)]
FOLDER = os.environ.get("TOKENIZER_DIR", "")


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _table(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string")


def test_packing_uses_as_few_sequences_as_possible():
    rng = random.Random(1)
    lengths = []
    for _ in range(150):  # full sequences, cut into pieces
        cuts = sorted(rng.sample(range(1, 512), rng.randrange(1, 7)))
        lengths += [b - a for a, b in zip([0, *cuts], [*cuts, 512])]
    rng.shuffle(lengths)
    packed = packing.pack_lengths(lengths, 512)
    assert sorted(i for own in packed for i in own) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in own) for own in packed) <= 512
    assert len(packed) <= 151


def test_near_duplicate_fingerprints_and_groups(spark):
    rng = random.Random(2)
    texts = [(i, _text(rng, rng.randrange(1, 60))) for i in range(0, 80, 2)]
    for i, t in texts[:20]:
        words = t.split()
        words[rng.randrange(len(words))] = "OTHER"
        texts.append((i + 101, " ".join(words)))
    texts += [(300, None), (301, "  \n"), (302, texts[5][1].upper()), (303, "É é\ta b c"), (304, "É é a B c")]

    def fingerprint(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        runs = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))

    bits = {i: fingerprint(t) for i, t in texts}
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
    found = simhash.near_duplicates(_table(spark, texts)).collect()
    assert {tuple(r) for r in found} == {(i, f"{bits[i]:016x}", group[i]) for i in bits} and len(set(group.values())) < len(bits)


def test_finer_grids_link_the_same_fingerprints(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(30)]
    points = sorted({c ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(20)})
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in points], "bits long")

    def groups(**options):
        links = simhash.link_fingerprints(table, 4, **options)
        return {tuple(r) for r in connected_components(links, "a", "b").collect()}

    assert groups() == groups(groups=9) != set()
    assert simhash.grid_groups(4, 200_000) == 7 and simhash.grid_groups(4, 10**9) > 9


def test_quality_scores_are_those_of_two_gaussians():
    rng = np.random.default_rng(3)
    samples = [rng.normal(size=(n, 4)) @ rng.normal(size=(4, 4)) + k for k, n in ((0, 300), (1, 200))]
    moments = [np.array([f(x) for x in samples]) for f in (len, lambda x: x.sum(axis=0), lambda x: x.T @ x)]
    model = quality.QuadraticDiscriminant.from_moments(*moments, shrinkage=0.2)
    x, logs = rng.normal(size=(50, 4)), []
    for own in samples:
        cov = np.cov(own.T, bias=True)
        cov = 0.8 * cov + 0.2 * np.diag(np.diag(cov) + 1e-3) + 1e-6 * np.eye(4)
        away = x - own.mean(axis=0)
        logs.append(np.log((len(own) + 1) / 502) - (np.linalg.slogdet(cov)[1] + (away * np.linalg.solve(cov, away.T).T).sum(axis=1)) / 2)
    assert np.allclose(model.score(x), 1 / (1 + np.exp(logs[0] - logs[1])), atol=1e-9)


def test_shards_hold_nearly_equal_bytes(spark):
    rng = random.Random(4)
    texts = [(i, "é" + _text(rng, rng.randrange(1, 90))) for i in range(600)] + [(600, None), (600, None), (None, "x"), (601, _text(rng, 700))]
    rows = sharding.assign_shards(_table(spark, texts), shards=5).collect()
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    held = defaultdict(int)
    for r in rows:
        held[r["shard"]] += r["size"]
    assert set(held) == set(range(5))
    assert max(held.values()) - min(held.values()) <= max(r["size"] for r in rows)


def test_benchmark_words_of_every_document(spark):
    rng = random.Random(5)
    items = [(f"i{k}", _text(rng, rng.choice([3, 9, 10, 11, 25]))) for k in range(30)] + [("none", "?!"), ("null", None)]
    texts = []
    for i in range(120):
        words = _text(rng, rng.randrange(0, 40)).split()
        for _ in range(rng.randrange(3)):
            source = rng.choice(items[:30])[1].split()
            a = rng.randrange(len(source))
            at = rng.randrange(len(words) + 1)
            words[at:at] = source[a : a + rng.randrange(1, 26)] if rng.random() < 0.5 else source
        texts.append((i, ", ".join(words).upper()))

    def words_of(text):
        return "".join(c.lower() if c.isascii() and c.isalnum() or not c.isascii() else " " for c in text or "").split()

    want = set()
    for i, text in texts:
        own, hit, ids = words_of(text), set(), set()
        for item, item_text in items:
            other = words_of(item_text)
            size = min(10, len(other))
            windows = {tuple(other[k : k + size]) for k in range(len(other) - size + 1)} if other else set()
            for k in range(len(own) - size + 1) if windows else ():
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids.add(item)
        want.add((i, len(own), len(hit), tuple(sorted(ids))))
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_benchmark_words(_table(spark, texts), bench).collect()
    assert {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found} == want and sum(h for _, _, h, _ in want) > 500


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name, monkeypatch):
    """Texts of odd white space, special tokens and other scripts, also when
    the encoder often forgets."""
    rng = random.Random(6)
    parts = [*"   \n\t.!1", "a", "the", "Σ", "é", "<|endoftext|>", "\xa0", "　", "\r\n", "中", "\x00", "\x1c", "'s", "﻿"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)] + [_text(rng, 50) for _ in range(50)]
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 100_000)
    encoder, tokenizer = tokens.PieceEncoder(os.path.join(FOLDER, name)), Tokenizer.from_file(os.path.join(FOLDER, name))
    for first in range(0, len(texts), 250):
        own = texts[first : first + 250]
        ids, counts = encoder.encode(own)
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in own]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_marks_and_accents_keep_their_ids(name):
    rng = random.Random(8)
    parts = [*"aBzÉéßſİŉµªJʼ,._»5-", "\u030c", "\u0958", "Ａ", "ﬁ", "word", " ", " ", ", ", ". "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    encoder, tokenizer = tokens.PieceEncoder(os.path.join(FOLDER, name)), Tokenizer.from_file(os.path.join(FOLDER, name))
    ids, counts = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = tokens.PieceEncoder(os.path.join(FOLDER, "word_bpe_49k.json"))
    encoder.encode(["red, red. red", "red blue, blue. blue"])
    assert len(encoder.table) == 4


def test_common_words_skip_the_steps_before_the_model(monkeypatch):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = tokens.PieceEncoder(os.path.join(FOLDER, name))
        encoder.encode(["first"])
        for slow in ("_encode_row", "_encode_each"):
            monkeypatch.setattr(encoder, slow, None)
        assert encoder.encode(["first Été Straße"])[1][0] > 3


def test_pipeline_stage_by_stage(spark, tmp_path):
    rng = random.Random(7)
    good = {i: "\n".join(_text(rng, 25) for _ in range(4)) for i in range(80)}
    poor = {i: " ".join(rng.choice(["$$$", "###", "@@", "%%%%", "=="]) for _ in range(60)) for i in range(100, 160)}
    line, leak = _text(rng, 30), _text(rng, 20)
    docs = good | poor
    docs[3] += "\n" + line
    docs[40] += "\n" + line
    docs[50] = docs[20].replace(docs[20].split()[40], "changed", 1)  # a near copy
    docs[51], docs[52] = docs[21], docs[22]
    docs[60] = f"{docs[60]} {leak}"
    labels = [(i, int(i < 100), 0) for i in docs if i % 2]
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, leak)], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    kept, rows = {}, tables["documents"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, rows, str(tmp_path)).write.parquet(f"{tmp_path}/after/{name}")
        rows = spark.read.parquet(f"{tmp_path}/after/{name}")
        if name != "packing":
            assert rows.columns == tables["documents"].columns
            kept[name] = {r["doc_id"]: r["text"] for r in rows.collect()}
    assert kept["quality"] == {i: docs[i] for i in good}
    assert set(kept["lines"]) == set(good)
    assert kept["lines"][3] == docs[3] and kept["lines"][40] == good[40]
    assert {i for i in good if kept["lines"][i] != docs[i]} == {40, 50, 51, 52}
    # Copies have lost all lines by then, and one empty text stays.
    assert set(kept["near_duplicates"]) == set(good) - {52}
    assert set(kept["benchmark"]) == set(good) - {52, 60}
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    sizes = Counter()
    for r in rows.collect():
        sizes[r["doc_id"]] += r["length"]
    assert sizes == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in kept["benchmark"].items()}
    run = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r["doc_id"] for r in run.collect()) == sorted(r["doc_id"] for r in rows.collect())


def test_tables_of_a_stage_go_when_it_is_written(spark, tmp_path):
    with stored_meanwhile(spark):
        inside = stored(spark.range(3), "made_up")
        inside.write.parquet(f"{tmp_path}/result")
        (file, *_) = inside.inputFiles()
    outside = stored(spark.range(3), "made_up")
    assert not os.path.exists(file.removeprefix("file://")) and outside.count() == 3
