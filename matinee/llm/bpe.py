"""Shuffle-free byte-level BPE encoding and decoding of a corpus. Token ids match tiktoken's."""

import base64
import struct
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.corpus import doc_id, cache_per_worker, text
from matinee.llm.id_cache import TokenIdCache
from matinee.llm.prefix_encoder import PrefixEncoder
from matinee.llm.words import iter_chunks

# Standard pre-tokenisation into contractions, words, numbers, punctuation and whitespace, each encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHUNK_BYTES = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """Read tokens, indexed by rank, from a file with a base64 token and its rank per line. Unused ranks are empty."""
    with open(path, "rb") as rank_file:
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in filter(None, map(bytes.split, rank_file))
        }
    return [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]


def _build_cached_encoder(tokens: list[bytes]) -> TokenIdCache:
    encoder = PrefixEncoder(tokens)

    def encode_pieces(pieces: list[bytes]) -> list[bytes]:
        encodings = (encoder.read_back(encoder.last_tokens(piece)) for piece in pieces)
        return [struct.pack(f"<{len(ids)}i", *ids) for ids in encodings]

    return TokenIdCache(encode_pieces)


def encode(
    docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return doc_id and the token ``ids`` for each row, encoding each match of the pattern separately.

    There are no special tokens. Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_cache = cache_per_worker(docs.sparkSession, _build_cached_encoder, tokens)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            texts = chunk["text"].to_numpy(zero_copy_only=False)
            matches = pa.array(
                [split(content, concurrent=False) for content in texts],
                pa.list_(pa.string()),
            )
            pieces, offsets = arrays.from_lists(matches)
            pieces = pieces.dictionary_encode()
            ids = arrays.to_lists(
                *get_cache().ids(pieces.dictionary, pieces.indices, offsets)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    return docs.select(doc_id(), text()).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. A null list is treated as empty; an unknown id is an error."""
    get_vocabulary = cache_per_worker(
        encoded.sparkSession,
        pa.array,
        [token or None for token in tokens],
        pa.large_binary(),
    )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.from_lists(id_lists)
        pieces = get_vocabulary().take(ids)
        if pieces.null_count:
            raise ValueError("An id is null or stands for no token.")
        data, byte_offsets = arrays.from_binary(pieces)
        return arrays.to_binary(data, byte_offsets[offsets])

    return encoded.withColumn("decoded", decode_ids("ids"))


def _update_last_tokens(
    encoder: PrefixEncoder, old: list[bytes], table: list[int], new: list[bytes]
) -> list[int]:
    """Return the last-token table for the new pieces, recomputing only from the first to the last changed piece."""
    prefix_len = len(commonprefix([old, new]))
    suffix_len = len(commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]]))
    removed = old[prefix_len : len(old) - suffix_len]
    inserted = new[prefix_len : len(new) - suffix_len]
    start = sum(map(len, old[:prefix_len]))
    reused = (
        table[start : start + len(commonprefix([removed[0], inserted[0]]))]
        if removed and inserted
        else ()
    )
    recomputed = (
        encoder.last_tokens(piece, () if index else reused)
        for index, piece in enumerate(inserted)
    )
    return list(
        chain(table[:start], *recomputed, table[start + sum(map(len, removed)) :])
    )


def reencode(
    edited: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Incrementally update the output of ``encode_prefixes`` after an append or edit, returning the same schema.

    Each input row has the new ``text``, the ``old_text`` and the old text's ``last_tokens``; nulls are treated as
    empty. Only entries from the first changed byte to the end of the last changed match are recomputed. The ids
    match those from ``encode``.
    """
    get_encoder = cache_per_worker(edited.sparkSession, PrefixEncoder, tokens)

    def reencode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        list_type = pa.list_(pa.int32())
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            tables = []
            for row in chunk.to_pylist():
                old, new = (
                    [piece.encode() for piece in split(row[name] or "")]
                    for name in ("old_text", "text")
                )
                tables.append(
                    _update_last_tokens(
                        get_encoder(), old, row["last_tokens"] or [], new
                    )
                )
            ids = pa.array(map(get_encoder().read_back, tables), list_type)
            columns = {name: chunk[name] for name in ("doc_id", "text")}
            yield pa.record_batch(
                columns | {"last_tokens": pa.array(tables, list_type), "ids": ids}
            )

    rows = edited.select(doc_id(), text(), "old_text", "last_tokens")
    return rows.mapInArrow(
        reencode_batches,
        "doc_id long, text string, last_tokens array<int>, ids array<int>",
    )


def encode_prefixes(
    docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode texts for later incremental updates, returning doc_id, text, ``last_tokens`` (one per byte) and ids."""
    null_last_tokens = F.lit(None).cast("array<int>").alias("last_tokens")
    return reencode(
        docs.select(doc_id(), text(), F.lit("").alias("old_text"), null_last_tokens),
        tokens,
        pattern,
    )
