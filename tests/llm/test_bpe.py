"""Test byte-pair encoding against tiktoken."""

import hashlib
from functools import cache

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from matinee.llm import bpe, queries
from matinee.llm.prefix_encoder import PrefixEncoder
from matinee.llm.tables import get_vocabulary_path
from tests.llm.corpora import sort_rows, corpus, make_edge_case_rows, generate_text


@cache
def vocabulary(
    name: str = "byte_bpe_50k.tiktoken",
) -> tuple[list[bytes], PrefixEncoder, tiktoken.Encoding]:
    tokens = bpe.read_ranks(get_vocabulary_path(name))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokens, PrefixEncoder(tokens), reference


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.text() | st.text("ae tnh'\n", max_size=200) | st.text("0-=.", max_size=200))
def test_last_token_table_encodes_every_prefix(name, text):
    _, encoder, reference = vocabulary(name)
    pieces = [piece.encode() for piece in regex.findall(bpe.SPLIT_PATTERN, text)]
    tables = list(map(encoder.last_tokens, pieces))
    assert encoder.read_back(sum(tables, [])) == reference.encode_ordinary(text)
    for piece, table in zip(pieces, tables):
        half = len(piece) // 2
        assert encoder.last_tokens(piece[:half]) == table[:half]
        assert encoder.last_tokens(piece, table[:half]) == table


def test_edge_cases_match_tiktoken_and_round_trip(spark):
    tokens, _, reference = vocabulary()
    rows = bpe.decode(
        bpe.encode(corpus(spark, make_edge_case_rows()), tokens), tokens
    ).collect()
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(
        (row.doc_id, row.ids, bytes(row.decoded)) for row in rows
    ) == sort_rows(expected)


def test_reencode_matches_full_encoding_after_appends_and_edits(spark):
    tokens, _, reference = vocabulary()
    text = generate_text(1, 60) + " it'l  " + "internationalization" * 20
    edits = [(text[:pos], text) for pos in range(0, len(text), 7)] + [
        (text, text),
        (text, None),
        (None, "new"),
    ]
    edits += [
        (text, text[:pos] + replacement + text[pos + 2 :])
        for pos in range(0, len(text), 5)
        for replacement in ("", " ", "é'l")
    ]
    old_df = bpe.encode_prefixes(
        corpus(spark, [(doc_id, before) for doc_id, (before, _) in enumerate(edits)]),
        tokens,
    )
    new_df = spark.createDataFrame(
        [(doc_id, after) for doc_id, (_, after) in enumerate(edits)],
        "doc_id long, text string",
    )
    actual = bpe.reencode(
        old_df.withColumnRenamed("text", "old_text").join(new_df, "doc_id"), tokens
    ).select("doc_id", "ids")
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference.encode_ordinary(after or ""))
        for doc_id, (_, after) in enumerate(edits)
    )


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    tokens = vocabulary()[0]
    assert (
        bpe.decode(spark.createDataFrame([(None,)], "ids array<int>"), tokens)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        bpe.decode(
            spark.createDataFrame([([len(tokens)],)], "ids array<int>"), tokens
        ).collect()


def test_rejects_vocabulary_with_invalid_merge():
    with pytest.raises(ValueError, match="not a merge"):
        PrefixEncoder([bytes([byte]) for byte in range(256)] + [b"abc"])


def test_query_matches_tiktoken_on_sample_data(spark, data_root):
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = vocabulary()[2].encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sort_rows(
        queries.bpe_round_trip(spark, f"{data_root}/sf0.001")
    ) == sort_rows(expected)
