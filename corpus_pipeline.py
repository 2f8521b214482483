"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read back as the next one's ``docs``:

* quality: documents that the quality classifier rejects go
* near_duplicates: of each group of near duplicates, one document stays
* mixing: documents are sampled so that sources, languages and kinds of text
  have their target shares of all tokens
* packing: the rest is encoded and laid out in sequences of equal length, one
  row per piece of a document
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.llm import mixing, near_duplicates, packing, quality, queries
from obsmart.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    scored = quality.score(docs, queries.quality_model(spark, docs, sf_dir))
    return scored.where(F.col("score") >= quality.GOOD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and kinds of text."""
    return mixing.mix(docs, mixing.kind_of_text(F.col("text")), queries.MIX_TEMPER, queries.MIX_SHARE).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of equal length, with their token ids."""
    encoded = packing.encode_documents(docs, queries.tokenizer_path(), queries.PACKING_END_ID)
    return packing.pack(encoded, queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
