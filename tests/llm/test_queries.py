"""Test the full-table queries on the sample tables against their SQL definitions or a direct computation."""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metrolens.definitions import get_sql_definition
from metrolens.llm import queries
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.test_packing import serialize_token_ids
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.top_matches,
        queries.repeated_passage_report,
        queries.embedding_groups,
        queries.shingle_groups,
    ],
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), get_sql_definition(query.__name__), sample_dir
    )


def test_encode_documents_matches_sentencepiece(spark, sample_dir, texts):
    encode = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    ).encode
    expected = [
        (doc_id, encode(text), len(encode(text)), True)
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.encode_documents(spark, sample_dir), expected)


def test_packing_manifest(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY))
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    rows = queries.build_packing_manifest(spark, sample_dir).collect()
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            serialize_token_ids(token_ids[row.doc_id][row.start :][: row.length])
        )
        assert (row.doc_tokens, row.offset, 4096 % row.length) == (
            len(token_ids[row.doc_id]),
            0,
            0,
        )


def test_shard_manifest(spark, sample_dir, texts):
    manifest_df = queries.build_shard_manifest(spark, sample_dir)
    assert_shards_balanced_and_contiguous(manifest_df.collect(), 8)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(manifest_df.drop("shard", "slot"), expected)


def test_text_extraction_and_language_identification_cover_all_rows(
    spark, sample_dir, texts
):
    pages = {
        row.page_id: row
        for row in queries.extract_page_texts(spark, sample_dir).collect()
    }
    assert len(pages) == pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    assert all(0 < row.n_chars == len(row.text) for row in pages.values())
    predictions = queries.identify_corpus_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions if row.page_id is None) == sorted(
        texts
    )
    language_matches = [
        f"/{row.language}/" in pages[row.page_id].url
        for row in predictions
        if row.doc_id is None
    ]
    assert len(language_matches) == len(pages) and sum(language_matches) > 0.9 * len(
        pages
    )
