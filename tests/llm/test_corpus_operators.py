"""Corpus operators against brute force, on small rows made up for the tests:
null, empty and repeated texts, ties, and other columns with common names."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashkit.llm import decontamination, line_dedup, neighbours, packing, quality, repeats, sharding, simhash, token_counts, token_files
from crashkit.session import checkpoint_root

SCHEMA = "doc_id long, text string, n long, first string"
WORDS = [f"w{i}" for i in range(400)]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    long = _text(rng, 120)
    line = _text(rng, 30)
    edited = line.replace(line.split()[0], "other", 1)
    return {
        1: None, 2: "", 3: long, 4: long, 5: long + " tail", 6: f"{line}\nmine {_text(rng, 12)}",
        7: f"{_text(rng, 9)}\n{edited}", 8: "Éa <|endoftext|> Σ x", 9: "a" * 700, 10: _text(rng, 3000), 11: "one",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, 0, "x") for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_counts_and_packing_follow_the_tokenizer(docs, texts, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    counted = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, TOKENIZER).collect()}
    assert counted == {k: len(v) for k, v in ids.items()}
    placed = packing.pack_documents(docs, TOKENIZER, capacity=512).collect()
    used = Counter()
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
        own = np.array([*ids[r["doc_id"]], 1], "<u4")[r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(own.tobytes()) == r["ids_crc32"]
    assert max(used.values()) <= 512 and sum(used.values()) == sum(len(v) + 1 for v in ids.values())
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(docs, texts, empty, tmp_path, name):
    path = os.path.join(os.path.dirname(TOKENIZER), name)
    tokenizer = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}/a", path, length=64, end_id=2)
    start, want = 0, []
    for k in sorted(texts):
        own = np.array([*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((k, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert sorted(tuple(r) for r in token_files.read_documents(manifest).collect()) == want
    assert token_files.read_documents(token_files.write_token_files(empty, f"file://{tmp_path}/b", path)).count() == 0


def _assert_repeats_removed(docs, texts, length=200):
    raw, seen = {k: (t or "").encode() for k, t in texts.items()}, Counter()
    for t in raw.values():
        seen.update(t[i : i + length] for i in range(len(t) - length + 1))
    found = {r["doc_id"]: r["kept"] for r in repeats.remove_repeats(docs, length).collect()}
    for k, t in raw.items():
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                hit[i : i + length] = True
        assert found[k] == np.frombuffer(t, np.uint8)[~hit].tobytes(), k


def test_repeated_strings_are_cut_out(docs, texts, empty):
    _assert_repeats_removed(docs, texts)
    assert repeats.remove_repeats(empty).count() == 0


def test_passage_in_many_surroundings_is_split(spark, monkeypatch):
    """No task gets all the different surroundings of one common passage."""
    rng = random.Random(3)
    passage = _text(rng, 70)
    texts = {k: f"{_text(rng, 40)} {passage[k % 3 :]} {_text(rng, 40)}" for k in range(150)}
    texts |= {k: texts[k - 150] for k in range(150, 160)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = []
    split = repeats.split_stretches

    def watched(stretches, length):
        pieces = split(stretches, length)
        kinds = pieces.dropDuplicates(["group", "kind"]).groupBy("group").agg(F.count("*").alias("kinds"), F.sum(F.length("piece")).alias("bytes"))
        groups.extend(kinds.collect())
        return pieces

    monkeypatch.setattr(repeats, "GROUP_BYTES", 5000)
    monkeypatch.setattr(repeats, "split_stretches", watched)
    _assert_repeats_removed(docs, texts)
    assert groups and all(g["kinds"] == 1 or g["bytes"] <= 5000 for g in groups)


def test_near_duplicates_and_lines(docs, empty):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups[2] == groups[1] == 1 and groups[4] == 3
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns and not {2, 4} & {r["doc_id"] for r in kept.collect()}
    gone = {tuple(r) for r in line_dedup.repeated_lines(docs).collect()}
    assert (4, 0) in gone and (5, 0) in gone and (7, 1) in gone and not {k for k, _ in gone} & {1, 2, 3, 6, 11}
    assert line_dedup.remove_repeated_lines(docs).columns == docs.columns
    assert simhash.near_duplicates(empty).count() == line_dedup.remove_repeated_lines(empty).count() == 0


def test_shards_are_even_and_slots_gapless(docs, texts, empty):
    rows = sharding.assign_shards(docs, shards=3).collect()
    assert len(rows) == len(texts)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty).count() == 0


def test_benchmark_windows(spark, docs, texts, empty):
    leaked = " ".join(texts[3].upper().split()[20:30])
    bench = spark.createDataFrame([(7, leaked), (8, None), (9, ""), (10, "not here")], "item_id long, text string")
    hits = {r["doc_id"]: r["n_hit"] for r in decontamination.find_benchmark_words(docs, bench).collect()}
    assert {k for k, n in hits.items() if n} == {3, 4, 5} and hits[3] == 10
    assert {r["doc_id"] for r in decontamination.remove_contaminated(docs, bench).collect()} == set(texts) - {3, 4, 5}
    assert decontamination.find_benchmark_words(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_quality_on_held_out_documents(spark, data_dir, empty):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = quality.score_documents(docs, labels).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    right = sum(r["predicted"] == r["quality"] for r in rows)
    assert right >= 0.95 * len(rows)
    assert quality.score_documents(empty, labels).count() == 0


def test_neighbours_with_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, [0.0] * 8), (63, [float("nan")] * 8), (64, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5, share=1.0).collect()
    matrix = np.array([v for _, v in rows[:61]])
    for query in (0, 20, 40, 60):
        scores = np.round(matrix @ matrix[query], 9)
        order = [i for i in np.lexsort((np.arange(61), -scores)) if i != query][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == order
    assert neighbours.search_neighbours(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    """Groups of near copies that drift away from their first line, and lines
    that share a long passage without being alike."""
    rng = random.Random(11)
    lines, passage = [], _text(rng, 30)
    for _ in range(6):
        words = _text(rng, 60).split()
        for _ in range(25):
            words[rng.randrange(60)] = rng.choice(WORDS)
            lines.append(" ".join(words))
    lines += [f"{_text(rng, 10)} {passage} {_text(rng, rng.randrange(12))}" for _ in range(40)]
    lines += rng.choices(lines, k=20) + ["", "one two", "one two", "a b c d e", "A  b c d e"]
    rng.shuffle(lines)
    rows = [(k // 7, "\n".join(lines[k : k + 7])) for k in range(0, len(lines), 7)]
    sets = []
    for line in lines:
        words = line.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    gone = {
        (k // 7, k % 7) for k, own in enumerate(sets)
        if own and any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for s in sets[:k] if s)
    }
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.8)
    assert gone and {tuple(r) for r in found.collect()} == gone


def test_lines_of_few_words_repeat(spark):
    """The lines are made up for the test."""
    long, short = "这一行是为测试而编写的没有空格的长句子用来检查重复的行", "See also"
    docs = spark.createDataFrame([(1, f"{long}\n{short}\n \n"), (2, f"see  also\n{long}\n \n"), (3, f"{long}。\nalso see")], "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 0), (2, 1)}


def test_one_row_of_each_group_with_repeated_and_null_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (_text(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (2, b), (2, a), (None, c), (None, c), (3, d), (3, d)]
    kept = simhash.keep_first_of_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in kept) == Counter([(1, a), (2, b), (None, c), (3, d)])


def test_benchmark_in_blocks_finds_the_same(spark, monkeypatch):
    """Rows with equal or null ids keep their own counts."""
    rng = random.Random(9)
    items = [(k, _text(rng, 15)) for k in range(6)]
    rows = [(1, items[0][1]), (1, f"{items[1][1]} {items[5][1]}"), (None, items[2][1]), (None, "none"), (2, items[3][1]), (2, items[3][1])]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.find_benchmark_words(docs, bench).collect()
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    blocks = decontamination.find_benchmark_words(docs, bench).collect()
    assert len(blocks) == len(rows) and sorted(map(str, blocks)) == sorted(map(str, whole))


def test_neighbours_of_unequal_lengths(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 64)) * np.exp(rng.normal(size=(3000, 1)))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.search_neighbours(vectors, F.col("vec_id") % 50 == 0, k=20).collect()}
    hits = 0
    for query in range(0, 3000, 50):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        hits += sum((query, int(i)) in found for i in np.argsort(-scores)[:20])
    assert hits >= 0.9 * 60 * 20


def test_lines_of_many_texts_are_found_without_a_broadcast(spark, monkeypatch):
    words = [f"word{i}" for i in range(40)]
    rows = [(i, "\n".join(" ".join(words[(i + k) % 9 : (i + k) % 9 + 12]) for k in range(3)) + f"\nonly {i}") for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, "a b c d e"), (70, None)], "doc_id long, text string")
    want = {tuple(r) for r in line_dedup.remove_repeated_lines(docs).collect()}
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 0)
    root = checkpoint_root(spark) + "/crashkit"
    tables = lambda: {os.path.join(kind, run) for kind in os.listdir(root) for run in os.listdir(os.path.join(root, kind))}
    before = tables()
    left = line_dedup.remove_repeated_lines(docs)
    # Of all tables on the way, only the list of repeated lines is still needed.
    assert [t.split("/")[0] for t in tables() - before] == ["repeated_lines"]
    got = {tuple(r) for r in left.collect()}
    assert got == want and len(got) == 62 and got & set(rows) != set(rows)
