"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents that the one before has kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.decontamination import remove_contaminated
from rivulet.llm.language import UNKNOWN, identify_languages, learn_languages, least_score
from rivulet.llm.neardup import keep_one_per_class
from rivulet.llm.packing import pack_documents
from rivulet.llm.secret_scan import labelled_strings, redact_secrets, train_random_model
from rivulet.llm.storage import stored
from rivulet.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that the labelled ones teach; texts without letters go.

    A document without a label goes if its text is less like every language than
    all but a thousandth of the labelled texts are. Without labels to learn from,
    every text with a letter stays.
    """
    prototypes = learn_languages(docs)
    if not any(p.any() for p in prototypes.values()):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = stored(identify_languages(docs, prototypes), "languages")
    known = F.col("lang").isNotNull() | (F.col("score") >= least_score(found))
    return found.where((F.col("lang_pred") != UNKNOWN) & known).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return redact_secrets(docs, train_random_model(labelled_strings(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
