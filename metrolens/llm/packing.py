"""Pack tokenized documents into training sequences by power-of-two decomposition.

Based on Pouransari et al., "Dataset Decomposition" (2024). Each document is split according to the binary
representation of its length, and each chunk becomes one sequence. Sequences are bucketed by length, and each bucket
is divided into batches with equal token counts. There is no padding, and no sequence spans multiple documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.llm.support.frames import (
    column,
    get_shuffle_partitions,
    unique_column_name,
)
from metrolens.llm.support.repeats import with_salt
from metrolens.llm.tokens import TOKEN_BYTES, tokenize

_NUM_LENGTH_BUCKETS = 32


def decompose_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Apply ``tokenize`` and then ``decompose`` to documents whose ids may be null or duplicated.

    Rows that share an id, even exact duplicates, each get a distinct salt in ``turn``. This distinguishes their chunks
    and spreads them over all partitions of their buckets. Salting reads only the ids, so each text is tokenized once.
    """
    df = docs.select(
        column(id_col).alias("doc_id"), column(text_col).cast("string").alias("text")
    )
    tokenized = tokenize(
        with_salt(df, "doc_id", "turn", together=1),
        tokenizer_path,
        end_id,
        by_word=by_word,
    )
    return decompose(tokenized, max_length, turn_col="turn")


def decompose(
    tokenized: DataFrame,
    max_length: int = 4096,
    *,
    id_col: str = "doc_id",
    tokens_col: str = "tokens",
    turn_col: str | None = None,
) -> DataFrame:
    """Split each document into chunks of ``max_length`` tokens, and the remainder into decreasing powers of two.

    Returns ``doc_id``, ``turn``, ``start``, ``length``, the document's ``doc_tokens`` and the chunk's ``tokens``.
    ``turn`` is a salt that distinguishes rows with the same id, and is 0 without a ``turn_col``. Every token belongs
    to exactly one chunk, whatever the document length. Null or empty tokens produce no chunks, although ``tokenize``
    emits the end id even for null text. Rows are split independently of their ids, other columns are ignored, and
    empty input yields an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    salt = (column(turn_col) if turn_col else F.lit(0)).cast("long")
    df = tokenized.select(column(id_col), salt, column(tokens_col)).toDF(
        "doc_id", "turn", "tokens"
    )
    df = df.withColumn("doc_tokens", F.expr(f"length(tokens) DIV {TOKEN_BYTES}"))
    n_tokens = F.col("doc_tokens")
    starts = F.sequence(F.lit(0), n_tokens - max_length, F.lit(max_length))
    full_chunks = F.when(
        n_tokens >= max_length,
        F.transform(starts, lambda start: _piece_struct(start, max_length)),
    )
    lengths = [max_length >> shift for shift in range(1, max_length.bit_length())]
    tail_chunks = [
        F.when(
            n_tokens.bitwiseAND(length) > 0,
            _piece_struct(n_tokens.bitwiseAND(-2 * length), length),
        )
        for length in lengths
    ]
    chunks = df.select(
        "*",
        F.inline(
            F.concat(
                F.coalesce(full_chunks, F.array()),
                F.array_compact(F.array(*tail_chunks)),
            )
        ),
    )
    tokens = F.expr(
        f"substring(tokens, int(start) * {TOKEN_BYTES} + 1, int(length) * {TOKEN_BYTES})"
    )
    return chunks.select(
        "doc_id", "turn", "start", "length", "doc_tokens", tokens.alias("tokens")
    )


def bucket_sequences(
    chunks: DataFrame,
    batch_tokens: int = 65_536,
    *,
    seed: int = 0,
    lanes: int | None = None,
) -> DataFrame:
    """Shuffle the chunks within each length bucket, and assign each a unique ``sequence_id`` and a ``batch_id``.

    A batch holds equal-length sequences totalling ``batch_tokens`` tokens, or a single longer sequence. One length can
    dominate a corpus, so to avoid skew each bucket is hashed into ``lanes`` partitions (by default the session's
    shuffle partition count). Only the last batch of each partition can be incomplete. Ids depend only on ``seed``,
    ``lanes`` and the chunks, and are not consecutive. Duplicate chunks get distinct sequence ids. Other columns pass
    through, and existing columns with the output names are replaced.
    """
    lanes = lanes or get_shuffle_partitions(chunks)
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "turn", "start")
    length = F.col("length")
    partition_col = unique_column_name(chunks, "lane")
    position_col = unique_column_name(chunks, "place")
    partitioned = chunks.withColumn(partition_col, F.pmod(shuffle_key, F.lit(lanes)))
    window = Window.partitionBy(length, partition_col).orderBy(
        shuffle_key, F.xxhash64(*map(column, chunks.columns))
    )
    indexed = partitioned.withColumn(
        position_col, F.row_number().over(window).cast("long") - 1
    )

    def make_global_id(local_index: Column) -> Column:
        return (
            local_index * lanes + F.col(partition_col)
        ) * _NUM_LENGTH_BUCKETS + F.bit_count(length - 1)

    batch_index = F.expr(f"{position_col} DIV greatest({batch_tokens} DIV length, 1)")
    return indexed.withColumns(
        {
            "sequence_id": make_global_id(F.col(position_col)),
            "batch_id": make_global_id(batch_index),
        }
    ).drop(partition_col, position_col)


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by ``length`` to a new directory, keeping each batch's rows contiguous."""
    sorted_sequences = sequences.sortWithinPartitions(
        "length", "batch_id", "sequence_id"
    )
    sorted_sequences.write.partitionBy("length").parquet(output_dir)


def _piece_struct(start: Column, length: int) -> Column:
    return F.struct(
        start.cast("long").alias("start"), F.lit(length).cast("long").alias("length")
    )
