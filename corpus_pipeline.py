"""From raw documents to encoded training text, in stages that each read what the last one wrote.

Toxic documents go, repeated runs of lines are cut, one document of each group of near copies
stays, sources are repeated to their target shares, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.bpe import encode_documents
from leadlens.llm.jaccard_join import jaccard_components
from leadlens.llm.repeated_lines import without_repeated_lines
from leadlens.llm.source_mix import mix_sources
from leadlens.llm.tables import read, written
from leadlens.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that do not score as toxic."""
    return without_toxic(docs, read(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without runs of lines that came earlier; those with nothing left go."""
    count = "_" + max(docs.columns, key=len)  # a name that no column has
    cut = without_repeated_lines(docs, counted=count)
    return cut.where((F.col(count) == 0) | (F.trim("text") != "")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a word-shingle similarity of 0.8 or more: the smallest doc_id.

    Rows without a doc_id stay.
    """
    groups = jaccard_components(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents repeated to the target shares of their sources, in random order."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded text of every document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
