"""Exact shingle-set join against a comparison of all pairs; all texts are made up for the tests."""

import re

import numpy as np
import pytest

from rivulet.llm import bitmaps as bitmap_module
from rivulet.llm.bitmaps import bitmaps, pairs_across_classes
from rivulet.llm.queries import linked_documents
from rivulet.llm.setjoin import SPACED_CHARS, jaccard_components, shared_tiles, tile_keys
from rivulet.sources.tables import read_table


def sets_of(texts):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    return out


def by_all_pairs(ids, texts):
    """(doc_id, shingles, component) of every text; candidates share a shingle, as linked sets must."""
    sets = sets_of(texts)
    label = list(range(len(ids)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        shared = {}
        for g in s:
            for j in holders.setdefault(g, []):
                shared[j] = shared.get(j, 0) + 1
            holders[g].append(i)
        for j, both in shared.items():
            if 100 * both >= 90 * (len(s) + len(sets[j]) - both):
                label[root(i)] = root(j)
    least = {}
    for i, doc in enumerate(ids):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(s), least[root(i)]) for i, (doc, s) in enumerate(zip(ids, sets, strict=True)))


def edited(rng, words, changes):
    words = list(words)
    for at in rng.integers(0, len(words), changes):
        words[at] = f"x{rng.integers(1 << 40)}"
    return " ".join(words)


def test_components_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "one", "One ", "one two", "one two\x00", "a b c", "A\tB C", "a b c d"]
    for n in (12, 40, 200, 900):
        base = [f"w{x}" for x in rng.integers(0, 10_000, n)]
        texts += [edited(rng, base, k) for k in rng.integers(0, n // 12 + 2, 40)]
    texts += [t for t in texts[10:60]] + ["the same very long text " * 3000, "the same very long text " * 3001]
    ids = [int(i) for i in rng.permutation(len(texts))]
    found = jaccard_components(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == by_all_pairs(ids, texts)


def test_components_of_a_folder(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").collect()
    assert sorted(map(tuple, linked_documents(spark, sf001).collect())) == by_all_pairs(*zip(*docs, strict=True))


def test_many_variants_of_one_page(spark):
    """Pages that differ from a common one by a few words, most of them too much from each other."""
    rng = np.random.default_rng(11)
    base = [f"w{x}" for x in range(180)]
    texts = [edited(rng, base, k) for k in rng.integers(1, 6, 700)]
    ids = list(range(len(texts)))
    found = jaccard_components(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == by_all_pairs(ids, texts)


def test_null_and_shared_ids(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "quite another text"), (None, None), (9, "a B c d")]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS size"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [(None, 2, 5), (5, 2, 5), (5, 1, 5), (None, 0, None), (9, 2, 5)]))
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_tiles_move_their_rows_once(spark):
    """Tiles 1 and 2 have the same members, tile 3 one more, tile 4 only one."""
    rows = [(7, 1), (8, 1), (7, 2), (8, 2), (7, 3), (8, 3), (5, 3), (9, 4)]
    tiles = shared_tiles(spark.createDataFrame(rows, "node long, tile long"))
    members = {}
    for r in tiles.collect():
        members.setdefault((r.tile, r.least), []).append(r.node)
    assert sorted((least, sorted(nodes)) for (_, least), nodes in members.items()) == [(5, [5, 7, 8]), (7, [7, 8])]
    plan = tiles._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 1 and "Join" not in plan


@pytest.mark.parametrize("block", [3, 512])
def test_tiles_of_one_or_many_blocks_give_the_same_pairs(spark, monkeypatch, block):
    """All sets are equal, so every two of a tile with different labels are a pair."""
    monkeypatch.setattr(bitmap_module, "BLOCK", block)
    tiles = {1: range(11), 2: (20, 21), 3: (0, 1)}
    label = {node: node % 4 if node < 11 else node for node in (*range(11), 20, 21)} | {1: 0}
    sets = spark.createDataFrame([(node, 5, bytes(8)) for node in label], "node long, size long, bitmap binary")
    rows = spark.createDataFrame([(tile, node) for tile, nodes in tiles.items() for node in nodes], "tile long, node long")
    found = pairs_across_classes(rows, sets, spark.createDataFrame(list(label.items()), "node long, label long"), 0.9, False)
    expected = {(a, b) for nodes in tiles.values() for a in nodes for b in nodes if a < b and label[a] != label[b]}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize(("nodes", "more"), [(4, False), (40, True)])
def test_few_pairs_are_compared_at_once(spark, nodes, more):
    """Equal sets in two classes: all pairs across them, or each set's likeliest partner where there are many."""
    label = {node: node % 2 for node in range(nodes)}
    sets = spark.createDataFrame([(node, 5, bytes(8)) for node in label], "node long, size long, bitmap binary")
    tiles = spark.createDataFrame([(1, node) for node in label], "tile long, node long")
    found = pairs_across_classes(tiles, sets, spark.createDataFrame(list(label.items()), "node long, label long"), 0.9, True).collect()
    assert {r.more for r in found} == {more}
    assert len(found) == (nodes // 2 if more else (nodes // 2) ** 2)


@pytest.mark.parametrize("size", [1, 9, 10, 11, 19, 57, 58, 400, 5000])
def test_linked_sets_share_a_tile_and_bitmaps_never_exceed_the_difference(size):
    rng = np.random.default_rng(size)
    most = max(1, size // 9)
    for _ in range(60):
        whole = rng.integers(0, 1 << 63, size + most, dtype=np.uint64)
        for gone, more in ((0, 0), (size // 19, size // 19), (0, size // 9), (size // 10, 0)):
            x, y = np.sort(whole[:size]), np.sort(whole[gone : size + more])
            both = len(np.intersect1d(x, y))
            assert 100 * both >= 90 * (len(x) + len(y) - both) or size < 19
            if 100 * both >= 90 * (len(x) + len(y) - both):
                of, keys = tile_keys(np.concatenate([x, y]), np.array([len(x), len(y)]))
                assert set(keys[of == 0]) & set(keys[of == 1])
            a, b = (np.frombuffer(m, np.uint8) for m in bitmaps(np.concatenate([x, y]), np.array([len(x), len(y)])))
            narrow = min(len(a), len(b))
            a, b = (np.bitwise_xor.reduce(m.reshape(-1, narrow), axis=0) for m in (a, b))
            assert np.bitwise_count(a ^ b).sum() <= len(x) + len(y) - 2 * both


def test_every_byte_but_white_space_belongs_to_a_word():
    assert [b for b in range(256) if not SPACED_CHARS[b]] == [9, 10, 11, 12, 13, 32]
