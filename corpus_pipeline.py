"""A corpus made ready for training: known languages, no near copies, no repeated passages, no benchmark items, packed.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, folder)``, where
``docs`` is what the step before it kept, and returns the documents that go on
with all their columns; the last one returns token sequences.  Rows with null or
repeated ids are documents of their own throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdensity.llm import benchmarks, languages, packing, passages, set_join
from busdensity.llm.jobs import training_vocabulary
from busdensity.llm.tables import attach, identified, saved


def _folded(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one named ``rest``, where their names can't clash."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("rest"))


def _unfolded(found: DataFrame, docs: DataFrame, **changed: str) -> DataFrame:
    """The columns of ``docs`` again; ``changed`` names those that a stage has set anew."""
    return found.select([F.col(changed[c]).alias(c) if c in changed else F.col("rest")[c].alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language; null texts and texts without letters go.  A missing ``lang`` is filled in, a given one stays."""
    found = languages.identify_languages(_folded(docs), languages.fit(docs), "rest")
    named = found.where(F.col("lang_pred") != languages.UNKNOWN).withColumn("named", F.coalesce("rest.lang", "lang_pred"))
    return _unfolded(named, docs, lang="named")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies: five-word shingles, a similarity of 0.8 or more.

    Texts that are null or without words have no copies, so they all stay.
    """
    known = identified(_folded(docs), "rest")
    groups = set_join.near_duplicate_groups(known.select(F.col("doc").alias("doc_id"), "text"), 5, 4, 5)
    copies = saved(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("doc")), "near-copies")
    return _unfolded(attach(known, copies, "doc", "left_anti"), docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of fifty words that stand earlier in the corpus; emptied ones go."""
    left = passages.remove_repeated_passages(_folded(docs), 50, "rest").where("n_removed = 0 or n_removed < n_words")
    if "n_chars" not in docs.columns:
        return _unfolded(left, docs, text="text")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("rest.n_chars"))
    return _unfolded(left.withColumn("chars", length.cast(docs.schema["n_chars"].dataType)), docs, text="text", n_chars="chars")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item; null and empty texts contain none."""
    known = identified(_folded(docs), "rest")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = benchmarks.contained_items(known.select(F.col("doc").alias("doc_id"), "text"), items)
    leaks = saved(found.select(F.col("doc_id").alias("doc")).distinct(), "leaks")
    return _unfolded(attach(known, leaks, "doc", "left_anti"), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of the documents and its place in a sequence of 2048 tokens; a null or empty text is its end mark alone."""
    return packing.pack_documents(docs, training_vocabulary())


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark items", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
