"""Text jobs against SQL, plus tokenizer edge cases."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rivulet.functions.text import whitespace_tokens, word_tokens
from rivulet.plans import text
from rivulet.sources import text as textio

CASES = [
    ("token_sequence", text.token_sequence, text.TOKEN_SEQUENCE_SQL),
    ("running_word_count", text.running_word_count_job, text.RUNNING_WORD_COUNT_SQL),
    ("running_word_count_whitespace", text.running_word_count_whitespace_job, text.RUNNING_WORD_COUNT_WHITESPACE_SQL),
    ("timed_word_window_count", text.timed_word_window_count_job, text.TIMED_WORD_WINDOW_COUNT_SQL),
    ("side_output_word_count", text.side_output_word_count_job, text.SIDE_OUTPUT_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001).collect(), duck(sf001, sql))


def test_word_count_files(spark, sf001, tmp_path):
    src = str(tmp_path / "src")
    spark.read.parquet(f"{sf001}/text_lines.parquet").select("text").write.text(src)
    got = text.word_count_files(spark, src, str(tmp_path / "out")).collect()
    assert_same(got, duck(sf001, text.WORD_COUNT_SQL))
    raw = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert all(len(line.split(" ")) == 2 for line in raw)


def test_word_tokens_edges(spark):
    df = spark.createDataFrame([("  Hello, wörld__x  ÉTÉ 42 ",), ("",), ("   ",)], "text string")
    got = [r.t for r in df.select(word_tokens(F.col("text")).alias("t")).collect()]
    assert got == [["hello", "w", "rld__x", "t", "42"], [], []]


def test_whitespace_tokens_edges(spark):
    df = spark.createDataFrame([("a  b\tc ",), ("",), (" \t ",), (" x",)], "text string")
    got = [r.t for r in df.select(whitespace_tokens(F.col("text")).alias("t")).collect()]
    assert got == [["a", "", "b", "c"], [""], [], ["", "x"]]


def test_copy_replaces_destination(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    lines = ["a\tb", "", "  ünï  ", "x"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(src)
    spark.createDataFrame([("old",)], "value string").write.text(dst)
    textio.copy_text_dataset(spark, src, dst)
    assert sorted(r.value for r in textio.scan_text(spark, dst).collect()) == sorted(lines)


def test_partition_counts_sum(spark, sf001):
    got = text.partition_counts_job(spark, sf001).collect()
    assert sum(r.rows for r in got) == spark.read.parquet(f"{sf001}/text_lines.parquet").count()
    assert len({r.partition_id for r in got}) == len(got)


def test_word_count_overwrites_output(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    spark.createDataFrame([("a b a",)], "value string").write.text(src)
    text.word_count_files(spark, src, out)
    got = sorted(tuple(r) for r in text.word_count_files(spark, src, out).collect())
    assert got == [("a", 2), ("b", 1)]


def test_sink_csv_and_sink_text_separators(spark, tmp_path):
    df = spark.createDataFrame([("hello", 2), ("a b", 1)], "word string, count long")
    out = str(tmp_path / "csv")
    textio.sink_csv(df, out, sep=" ")
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ['"a b" 1', "hello 2"]
    out2 = str(tmp_path / "txt")
    textio.sink_text(df, out2, ["word", "count"], sep="\t")
    assert sorted(r.value for r in spark.read.text(out2).collect()) == ["a b\t1", "hello\t2"]


def test_side_output_lines(spark, tmp_path):
    import datetime as dt

    t0 = dt.datetime(2025, 3, 3, 9, 0, 0)
    lines = spark.createDataFrame([("Short words AND wonderful extras", t0), ("and WONDERFUL", t0 + dt.timedelta(seconds=7))], "text string, arrived_at timestamp")
    side = str(tmp_path / "side")
    counts = {(r.word, r.window_start.second): r["count"] for r in text.side_output_word_count(spark, lines, side).collect()}
    assert counts == {("short", 0): 1, ("words", 0): 1, ("and", 0): 1, ("and", 5): 1}
    assert sorted(r.value for r in spark.read.text(side).collect()) == ["rejected: extras", "rejected: wonderful", "rejected: wonderful"]
