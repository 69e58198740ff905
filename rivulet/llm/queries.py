"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.alignment import link_counts
from rivulet.llm.decontamination import benchmark_hits
from rivulet.llm.extraction import extract_main_text
from rivulet.llm.language import identify_languages, learn_languages
from rivulet.llm.licenses import scan_licenses
from rivulet.llm.neardup import near_duplicate_classes
from rivulet.llm.packing import pack_documents
from rivulet.llm.ranking import rank_documents
from rivulet.llm.secret_scan import KINDS, labelled_strings, scan_secrets, train_random_model
from rivulet.llm.setjoin import jaccard_components
from rivulet.llm.sharding import shard_by_bytes
from rivulet.llm.storage import stored
from rivulet.llm.topk import integer_vectors, top_k
from rivulet.llm.warc import mark_revisits, normalise_archives, read_archives, write_archives
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of greatest integer inner product for every fiftieth embedding."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prototypes = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 4096."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, the archives indexed, and the records read back."""
    target = scratch_path(spark, "warc")
    spread = lambda files: files.coalesce(1).repartition(max(1, files.count()))
    whole = stored(write_archives(mark_revisits(read_table(spark, folder, "pages")), f"{target}/whole"), "whole-files")
    indexed = stored(normalise_archives(spread(whole), f"{target}/indexed"), "indexed-files")
    return read_archives(spread(indexed))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base_places").cast("long").alias("n_base"),
        F.array_min("base_places")["start"].alias("first_word"),
        F.array_max("base_places")["start"].alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    dealt = shard_by_bytes(read_table(spark, folder, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and by character models."""
    docs = read_table(spark, folder, "documents")
    found = scan_secrets(docs.select("doc_id", "text"), train_random_model(labelled_strings(docs)))
    names = F.array(*map(F.lit, KINDS))
    told = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind_no"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind_no"] != KINDS.index("random"))
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(told(fixed), 256).alias("base_sha256"), told(F.col("spans")).alias("spans")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark items, and which items."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_links(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary fit together in every document."""
    files = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return link_counts(read_table(spark, folder, "documents"), *files)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that score highest for the words of every benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold nearly the same three-word shingles, as components."""
    return jaccard_components(read_table(spark, folder, "documents"))


# Every document scored for every item; words are runs of digits, letters and characters beyond ASCII.
RANKED_DOCUMENTS_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS row, doc_id,
                  regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words
           FROM documents),
s AS (SELECT count(*) AS docs, sum(len(words)) AS total FROM d WHERE len(words) > 0),
i AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM benchmark),
p AS (SELECT row, doc_id, word, n, count(*) AS tf FROM (SELECT row, doc_id, len(words) AS n, unnest(words) AS word FROM d)
      WHERE word IN (SELECT word FROM i) GROUP BY ALL),
w AS (SELECT word, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM p, s GROUP BY word, docs),
r AS (SELECT item_id, row, doc_id, CAST(sum(w * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * docs // total)))) AS BIGINT) AS score
      FROM i JOIN p USING (word) JOIN w USING (word), s GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM r WHERE score > 0 QUALIFY rank <= 50
"""
