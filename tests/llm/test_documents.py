"""Document operators against plain Python on small tables with odd rows."""

import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skuflow.llm import curve_shards, exact, neighbours, packing, quality, simhash, substrings
from skuflow.llm.words import encoded
from skuflow.session import fresh_dir

SCHEMA = "doc_id long, text string, source string, component_id string, n_removed string"


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    letters = np.random.default_rng(seed).integers(97, 117, (words, 5), np.uint8)
    return " ".join(bytes(row).decode() for row in letters)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    shared = prose(1, 60)
    return [
        None,
        "",
        " \n\t",
        "one",
        "one",
        "on e",
        f"{prose(2, 30)} {shared} {prose(3, 30)}",
        f"{shared}\n{prose(4, 10)}",
        f"{prose(5, 400)}\n{prose(6, 40)}",
        f"{prose(5, 400)} more\n{prose(6, 40)}",
        "la " * 90,
        prose(7, 9000),
        "日本語 ünḯ " + prose(8, 50),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "hot" if i % 3 else None, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_passages(docs, texts):
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    found = {r.doc_id: r for r in substrings.remove_repeated_passages(docs).collect()}
    for i, own in enumerate(words):
        gone = {i + k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(35)}
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))
        assert (found[i].text or "").split() == [w for k, w in enumerate(own) if k not in gone]


def test_crafted_words_stay(spark):
    """Made-up words that defeat sums of bytes weighted by powers: each letter depends on the ones in its number's bits."""
    ends = ["".join("ab"[(i.bit_count() + turn) % 2] for i in range(n)) for n in (64, 1024) for turn in (0, 1)]
    rows = [(i, f"{word} {prose(50 + i // 2, 34)}") for i, word in enumerate(ends)]
    found = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.n_removed for r in found.collect()} == {0}


def test_near_duplicates(docs, texts):
    prints = [simhash.fingerprint(t) for t in encoded(texts)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_links_across_leaves_of_the_tree(spark):
    """Made-up fingerprints in chains of 3 changed bits each, over many leaves: every chain is one component."""
    random = np.random.default_rng(9)
    prints, chain = [], {}
    for number in range(300):
        value = int(random.integers(0, 1 << 63))
        for _ in range(4):
            prints.append(value)
            chain[value] = number
            for bit in random.choice(64, 3, replace=False):
                value ^= 1 << int(bit)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 3, leaf_size=32).collect()
    root = {p: p for p in prints}

    def top(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for a, b in ((r.src % (1 << 64), r.dst % (1 << 64)) for r in links):
        assert chain[a] == chain[b]
        root[top(a)] = top(b)
    assert len({top(p) for p in prints}) == 300


def test_exact_duplicates_across_batches(spark, docs, texts):
    index = exact.DigestIndex(spark, fresh_dir(spark, "digests"))
    found = {r.doc_id: r for r in exact.deduplicate(docs, index).collect()}
    assert [i for i, r in sorted(found.items()) if not r.kept] == [0, 1, 3, 4]
    assert found[3].keep_id == 5 and found[3].group_size == 3 and found[0].keep_id == 2
    assert bytes(found[4].text_digest) == hashlib.sha256(b"one").digest()
    later = spark.createDataFrame([(100, "o n e"), (101, "new")], "doc_id long, text string")
    for _ in range(2):  # a named batch may be given again
        again = exact.deduplicate(later, index, "second").collect()
        assert {(r.doc_id, r.kept) for r in again} == {(100, False), (101, True)}
    assert not any(r.kept for r in exact.deduplicate(later, index, "third").collect())


def test_digest_index_opened_under_other_settings(spark):
    """Without broadcast joins, as with a large index, buckets are joined one by one."""
    path, other = fresh_dir(spark, "digests"), spark.newSession()
    batch = [(i, f"text {i}") for i in range(40)]
    exact.deduplicate(spark.createDataFrame(batch, "doc_id long, text string"), exact.DigestIndex(spark, path))
    other.conf.set("spark.sql.shuffle.partitions", "3")
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    index = exact.DigestIndex(other, path)
    again = other.createDataFrame(batch + [(40, "new")], "doc_id long, text string")
    assert [r.doc_id for r in exact.deduplicate(again, index).collect() if r.kept] == [40]
    assert other.read.parquet(path).count() == 41


def test_digest_index_without_stored_buckets(spark):
    path = fresh_dir(spark, "digests")
    digests = spark.range(40).selectExpr("unhex(sha2(string(id), 256)) AS digest", "id AS keep_id", "1L AS keep_length", "1L AS group_size")
    digests.repartition(5, "digest").write.bucketBy(5, "digest").option("path", path).saveAsTable("unmarked_digests")
    with pytest.raises(ValueError, match="buckets"):
        exact.DigestIndex(spark, path, 4)
    assert exact.DigestIndex(spark, path, 5).table().count() == 40
    assert exact.DigestIndex(spark, path).buckets == 5


def test_packing(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces, places = packing.pack_sequences(docs, file)
    tokenizer, ids = Tokenizer.from_file(file), defaultdict(list)
    for r in pieces.orderBy("doc_id", "piece").collect():
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    sequences = defaultdict(list)
    for r in places.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) == -(-sum(map(len, ids.values())) // 4096)


def test_curve_shards(docs, texts):
    found = curve_shards.shard_along_curve(docs, ["source", "doc_id"], 5, ["doc_id"]).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    order = [r.curve_index for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert order == sorted(order)


def test_written_shards_can_be_skipped(spark):
    """A filter on either column rules most files out by their statistics; the texts differ only near their ends."""
    rows = [(f"https://example.org/{i % 32:03d}", i * 7919 % 1024, i) for i in range(1024)]
    given = spark.createDataFrame(rows, "site string, size long, doc_id long")
    path = fresh_dir(spark, "shards")
    curve_shards.write_shards(curve_shards.shard_along_curve(given, ["site", "size"], 16, ["doc_id"]), path)
    files = [pq.read_table(f, partitioning=None) for f in Path(path).glob("shard=*/*.parquet")]
    assert sum(map(len, files)) == 1024 and len(files) == 16
    for column, value in (("site", rows[5][0]), ("size", 300)):
        assert sum(min(f[column].to_pylist()) <= value <= max(f[column].to_pylist()) for f in files) <= 6


def test_curve_neighbours_touch(spark):
    points = spark.range(256).selectExpr("id % 16 AS x", "id div 16 AS y")
    place = curve_shards.hilbert_index([points["x"], points["y"]], 4)
    path = [(r.x, r.y) for r in points.withColumn("h", place).orderBy("h").collect()]
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(path, path[1:]))


def test_quality_on_held_out_texts():
    """Only trusted good texts and a mixture are given; made-up junk must score lower than made-up prose."""
    good, junk = [prose(i, 80) + "." for i in range(300)], ["### %% " * (i % 30 + 5) for i in range(300)]
    features = [quality.text_features(t) for t in (good[:100], good[100:200] + junk[:200])]
    model = quality.fit(*features)
    assert 0.2 < model.prior < 0.5
    assert (model.score(quality.text_features(good[200:])) > 0.7).mean() > 0.95
    assert (model.score(quality.text_features(junk[200:])) < 0.7).all()


def test_quality_sample_holds_copies_in_proportion(spark):
    """A third of the made-up texts are equal, a third missing."""
    own = [text for i in range(1000) for text in ("same words here", None, prose(i, 5 + i % 7))]
    found = quality._sampled_features(spark.createDataFrame(list(enumerate(own)), "doc_id long, text string"), 300)
    same, missing = ((found == quality.text_features([text])).all(1).sum() for text in ("same words here", None))
    assert 60 <= same <= 140 and 60 <= missing <= 140 and 240 <= len(found) <= 360


def test_nearest_neighbours(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 16))
    vectors[7] = vectors[8] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    rows += [(910, [1.0, 0.0]), (911, [1.0, 0.5]), (912, [1.0, 1.0])]  # another length
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0 OR vec_id BETWEEN 800 AND 911 OR vec_id = 7")).orderBy("rank").collect():
        found[r.query_id].append(r.vec_id)
    assert (found.pop(910), found.pop(911)) == ([911, 912], [912, 910])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = {q: [i for i in np.argsort(-unit @ unit[q]) if i != q][:5] for q in found}
    assert len(found) == 31 and found[7][0] == 8
    assert np.mean([len(set(found[q]) & set(true[q])) / 5 for q in found]) >= 0.9


def test_passages_keep_other_columns(spark, monkeypatch):
    """Chunks of one document each; columns of any name come back as they were."""
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 1)
    rows = [(i, f"{prose(60, 40)} {prose(61 + i, 10)}", f"c{i}", None) for i in range(3)] + [(3, None, None, 5)]
    given = spark.createDataFrame(rows, "_row long, text string, chunk string, n_words int")
    found = {r._row: r for r in substrings.remove_repeated_passages(given).collect()}
    assert [(found[i].text, found[i].chunk, found[i].n_removed) for i in range(3)] == [(prose(61 + i, 10), f"c{i}", 40) for i in range(3)]
    assert (found[3].text, found[3].chunk, found[3].n_words) == (None, None, 0)
