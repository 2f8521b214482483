"""The corpus operators applied to the standard tables, one function per query.

Each takes the session and the folder that holds the tables, works on the
whole table, and returns plain columns: ids, places, scores and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.llm import byte_bpe, html_text, lexical, mixing, near_duplicates, nearest, packing, quality, records, sharding, trees, url_filter, whitening
from obsmart.session import new_run_dir

SEQUENCE_LENGTH = 2048
PACKING_END_ID = 1
RECORDS_END_ID = 2
SHINGLE_WORDS = 3
MAX_BITS = 3
NEAREST = 20
BEST_DOCUMENTS = 10
COMPONENTS = 8
SHARDS = 40
# Large sources, languages and kinds of text give way to smaller ones; a quarter of all tokens goes.
MIX_TEMPER = {"source": 0.7, "lang": 0.8, "topic": 0.9}
MIX_SHARE = 0.75
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def tokenizer_path() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its ids' checksum."""
    encoded = packing.encode_documents(table(spark, sf_dir, "documents"), tokenizer_path(), PACKING_END_ID)
    pieces = packing.pack(encoded, SEQUENCE_LENGTH)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place and checksum in the record files, as read back from them."""
    folder = new_run_dir(spark, "records")
    manifest = records.write_records(table(spark, sf_dir, "documents"), tokenizer_path(), RECORDS_END_ID, folder)
    back = records.read_records(manifest, folder)
    return back.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id it is linked to."""
    found = near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The longest matching rule and the verdict for every page's address."""
    return url_filter.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document along a curve through source, language and length."""
    docs = table(spark, sf_dir, "documents")
    dimensions = [F.col("source"), F.col("lang"), F.col("n_chars")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    placed = sharding.cut_runs(sharding.curve_order(docs, dimensions, "doc_id", weight=size), SHARDS)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return placed.select(
        "row.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that stay when sources, languages and kinds of text are mixed to their targets."""
    mixed = mixing.mix(table(spark, sf_dir, "documents"), mixing.kind_of_text(F.col("text")), MIX_TEMPER, MIX_SHARE)
    return mixed.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no classifier sees."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> trees.Trees:
    """The classifier fitted on the labels of ``docs``, without the held-out ones."""
    return quality.train(docs, table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score and whether it counts as good."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_model(spark, docs, sf_dir)
    scored = quality.score(docs.select("text", "doc_id"), model)
    return scored.select(
        "row.doc_id", F.coalesce(held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, among all others."""
    return nearest.search(table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0", NEAREST)


def byte_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids, and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    spec = byte_bpe.tokenizer_json(byte_bpe.read_ranks(ranks))
    encoded = byte_bpe.encode(table(spark, sf_dir, "documents").select("doc_id", "text"), spec)
    ids = F.col("token_ids")
    digests = encoded.select(
        "row.doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"), ids
    )
    return byte_bpe.decode(digests, spec).select("row.*", F.sha2("data", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that score highest for the words of each benchmark item."""
    found = lexical.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), BEST_DOCUMENTS)
    return found.select("item.item_id", "rank", "doc_id", "score")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's whitened coordinates, one row for each component, with measures of the fit.

    ``deviation`` is null where it exceeds a long, which takes very many vectors.
    """
    embeddings = table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    vectors = whitening.prepare(embeddings, whitening.fixed_point(F.col("embedding")))
    model = whitening.fit(vectors, COMPONENTS)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    turned = whitening.whiten(vectors, model)
    return turned.select("row.vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )
