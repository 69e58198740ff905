"""Ranked word search against SQL that scores every document, on tables and on made-up rows."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from rivulet.llm.queries import RANKED_DOCUMENTS_SQL, ranked_documents
from rivulet.llm.ranking import Segment, rank_documents


def by_sql(documents, benchmark):
    """The expected rows for two frames."""
    with duckdb.connect() as db:
        db.register("documents", documents)
        db.register("benchmark", benchmark)
        return sorted(db.execute(RANKED_DOCUMENTS_SQL).fetchall())


def test_all_documents_of_a_folder_are_ranked(spark, sf001):
    expected = by_sql(*(pd.read_parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark")))
    assert len(expected) == 50 * 40
    assert sorted(map(tuple, ranked_documents(spark, sf001).collect())) == expected


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    rng = np.random.default_rng(3)
    words = ["alpha", "Beta", "GAMMA", "delta9", "ünï", "e"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 12))) for _ in range(300)] + [None, "", "!?", "Alpha-beta"] + ["alpha beta"] * 120
    docs = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]
    items = [(1, "ALPHA beta"), (2, None), (3, "missing words"), (4, "e e e ünï Ünï"), (5, "..."), (6, "delta9 alpha gamma beta e")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = by_sql(pd.DataFrame(docs, columns=["doc_id", "text"]), pd.DataFrame(items, columns=["item_id", "text"]))
    monkeypatch.setattr("rivulet.llm.ranking.SEGMENT", 64)
    found = rank_documents(frames[0].repartition(3), frames[1])
    assert sorted(map(tuple, found.collect())) == expected
    assert {r[0] for r in expected} == {1, 4, 6}
    in_passes = rank_documents(frames[0], frames[1], pass_bytes=20)
    assert sorted(map(tuple, in_passes.collect())) == expected


def test_null_ids_come_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "a"), (2**53 + 1, "a"), (7, "a"), (7, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a")], "item_id long, text string")
    assert [(r["rank"], r.doc_id) for r in rank_documents(docs, items, k=4).orderBy("rank").collect()] == [(1, 7), (2, 7), (3, 2**53 + 1), (4, None)]
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_a_segment_finds_the_same_as_adding_up_all_postings(seed):
    rng = np.random.default_rng(seed)
    key = np.unique(rng.integers(0, 500 * 20, 3000))
    document, term, impact = key // 20, key % 20, rng.integers(0, 30, len(key))
    segment = Segment(500, 20, document, term, impact)
    for wanted in (np.array([3]), np.arange(20), np.array([1, 5, 7, 11])):
        total = np.bincount(document, impact * np.isin(term, wanted), minlength=500).astype(int)
        place, score = segment.search(wanted, 10, 0)
        least = max(1, np.sort(total)[-10])
        assert sorted(zip(place, score, strict=True)) == [(d, total[d]) for d in np.flatnonzero(total >= least)]
