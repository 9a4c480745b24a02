"""Queries that apply each corpus operator to a full table and return results that are easy to compare or audit.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as Parquet. Vocabulary files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.byte_tokens import tokenize_bytes
from metrolens.llm.embeddings import find_embedding_duplicates
from metrolens.llm.extraction import extract_main_text, fit_content_model
from metrolens.llm.genetic_packing import chunk_documents, pack_pieces
from metrolens.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from metrolens.llm.language import (
    extract_declared_language,
    fit_language_model,
    identify_languages,
)
from metrolens.llm.packing import bucket_sequences, decompose_documents
from metrolens.llm.pieces import encode_pieces, load_piece_model
from metrolens.llm.resampling import (
    sample_gumbel_top_k,
    fit_importance,
    add_importance_weights,
)
from metrolens.llm.search import top_k_search
from metrolens.llm.secret_scan import BASE_RULES, DEFAULT_RULES, scan_secrets
from metrolens.llm.sharding import shuffle_into_shards, write_shards
from metrolens.llm.substrings import remove_repeated_passages
from metrolens.llm.whitening import fit_whitening, identity_error, whiten
from metrolens.runtime import new_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the word vocabulary and split them into chunks with power-of-two lengths."""
    vocabulary_path = _get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    return decompose_documents(
        docs, vocabulary_path, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    )


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find the top 20 others by inner product after quantizing to steps of 1/64."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(component.cast("double") * 64)
        )

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_k_search(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, skip_own_id=True
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9, and select one to keep per cluster."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"), 0.9)


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 between their 4-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (by ``doc_id``) and of each page's main text (by ``page_id``).

    The text model is fitted on a sample of the documents' labels, which are not otherwise used for prediction. A
    document's source is used as its host; pages also provide a domain suffix and a declared language.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    model = fit_language_model(docs)
    texts = extract_main_text(
        pages.withColumn("declared", extract_declared_language("html")),
        fit_content_model(pages),
    )
    page_languages = identify_languages(
        texts, model, id_col="page_id", address_col="url", declared_col="declared"
    )
    return identify_languages(docs, model, address_col="source").unionByName(
        page_languages, allowMissingColumns=True
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    model = load_piece_model(_get_vocabulary_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), model, verify=True
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def build_secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report all secret spans in each document, with counts and a span digest for the three base kinds.

    A base span covers the whole match, so an assignment's span starts at its key. Pass ``ledger_dir`` to make later
    runs incremental; otherwise every run performs a full scan.
    """
    rules = [
        replace(rule, whole_match=True) if rule.kind == "assign" else rule
        for rule in DEFAULT_RULES
    ]
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"),
        ledger_dir or new_scratch_folder(spark),
        rules,
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text. The pages are unlabelled, so the model is fitted on synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_content_model(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def build_packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each training sequence to its document chunk, with a checksum in place of the tokens."""
    chunks = build_document_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    sequences = bucket_sequences(
        chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "batch_id",
    )


def build_shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write eight shuffled shards with equal row counts, then read back each document's position, size and checksum.

    ``output_dir`` must not exist yet; it defaults to a new directory in the shared scratch space.
    """
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=8)
    write_shards(sharded, shard_dir := output_dir or new_scratch_folder(spark))
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return (
        spark.read.schema(sharded.schema)
        .parquet(shard_dir)
        .select(
            "doc_id",
            (F.length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.lit("rows").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def build_importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank those selected in a 25% weighted sample."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted = add_importance_weights(
        docs, fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    ).drop("text")
    return sample_gumbel_top_k(weighted, 0.25, min_words=20, seed=7).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def build_best_fit_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each document chunk to its position in a 2,048-token sequence, with a checksum in place of the tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chunks = chunk_documents(
        tokenize_bytes(
            docs, _get_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir), end_id=0
        ).drop("text"),
        2048,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), 2048
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 32 whitened components of each embedding, along with audit metrics.

    Values are quantized to steps of 1/64 and offset by one million, so only a centred covariance stays accurate.
    ``deviation`` is a vector's exact squared distance from the mean, multiplied by the square of the vector count
    ``n``; it is null on long overflow. Vectors with a value that is null, non-finite or too large for a long are
    excluded.
    """

    def quantize_and_shift(value: Column) -> Column:
        return F.when(
            F.abs(value) < 2.0**56, F.floor(value.cast("double") * 64) + 1_000_000
        )

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize_and_shift)
    )
    model = fit_whitening(vectors, 32)
    valid_vectors = vectors.filter(
        (F.size("embedding") == model.dimensions) & F.forall("embedding", F.isnotnull)
    )
    totals = (
        valid_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
    )
    n = F.lit(model.moments.count).cast("long")
    sums = [F.lit(total) for _, total in sorted(totals.collect())]
    scaled_diffs = F.zip_with(
        "embedding",
        F.array(*sums),
        lambda x, total: F.try_subtract(F.try_multiply(n, x), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    whitened = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained)[F.col("place")].alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )


def _get_vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
