"""Redaction of personal data (PII) and of terms that could re-identify it (based on Sánchez and Batet, 2016).

Each distinct identifier is a protected entity c with information content IC(c) = -log p(c). A term t discloses
PMI(c, t) = log(p(c, t) / (p(c) p(t))) of that information. Probabilities are fractions of all documents, and c and t
co-occur when they are within a few words of each other. A term is risky if it discloses at least a configured fraction
of any entity's information content. Risky terms are generalised to their stem, or redacted if the stem is also risky.

All documents are scanned for risky terms. A rare word can appear near an entity once by chance, so in documents with
no entity mentions, a term is redacted only if it co-occurs with the same entity in several distinct texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.corpus import (
    IDENTITY_COLUMNS,
    doc_id,
    build_identity_columns,
    stored,
    materialise_step,
    text,
    wrap_rows,
)
from matinee.llm.forms import document_frequencies, build_form_filter, hash_forms
from matinee.llm.identifiers import (
    IDENTIFIER_KINDS,
    PREFILTER_PATTERN,
    find_identifiers,
)
from matinee.llm.words import Words, iter_chunks, split_terms

_ALL_KINDS = (*IDENTIFIER_KINDS, "name", "term")
_REDACTION_PLACEHOLDER = "[removed]"
_STEM_LENGTH = 4


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which entities to protect and how aggressively to redact related terms."""

    names: tuple[str, ...] = ()
    """Words or phrases to protect in addition to the detected identifiers."""
    disclosure: float = 0.9
    """Minimum fraction of an entity's information content that a term must disclose to be risky."""
    reach: int = 10
    """Size of the co-occurrence window, in terms on each side of an entity."""
    support: int = 1
    """Minimum number of distinct texts with the co-occurrence. At 1, a surname seen only near an address is redacted."""
    everywhere: bool = True
    """Whether to also redact risky terms in documents with no entity mentions."""
    support_elsewhere: int = 2
    """Minimum support in documents with no entity mentions. Only takes effect if greater than ``support``."""


class _ParsedBatch(NamedTuple):
    """Documents with their entity mentions and remaining terms. Offsets are code points in the concatenated texts."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    owners: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entities: np.ndarray
    terms: Words


def _parse_batches(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy, all_documents: bool
) -> Iterator[_ParsedBatch]:
    if not all_documents and not policy.names:
        batches = (
            batch.filter(pc.match_substring_regex(batch["text"], PREFILTER_PATTERN))
            for batch in batches
        )
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        mentions = [
            (row, span)
            for row, content in enumerate(texts)
            for span in find_identifiers(content, policy.names)
        ]
        encoded_mentions = [
            (row, _ALL_KINDS.index(kind), start, end)
            for row, (kind, start, end) in mentions
        ]
        row_indices, kinds, starts, ends = (
            np.array(encoded_mentions, np.int64).reshape(-1, 4).T
        )
        entities = pa.array(
            [
                f"{kind}:{texts[row][start:end].lower()}"
                for row, (kind, start, end) in mentions
            ],
            "string",
        )
        offsets = arrays.lengths_to_offsets([len(content) for content in texts])
        starts = starts + offsets[row_indices]
        ends = ends + offsets[row_indices]

        terms = split_terms(chunk["text"])
        continuation_positions = np.flatnonzero(
            arrays.from_binary(chunk["text"])[0] >> 6 == 2
        )
        char_offsets = (
            pos - np.searchsorted(continuation_positions, pos)
            for pos in (terms.starts, terms.ends)
        )
        terms = terms._replace(**dict(zip(("starts", "ends"), char_offsets)))
        overlap_starts = np.searchsorted(terms.ends, starts, side="right")
        overlap_ends = np.searchsorted(terms.starts, ends)
        term_mask = np.repeat(
            np.isin(np.arange(len(chunk)), row_indices) | all_documents,
            np.diff(terms.offsets),
        )
        term_mask[
            arrays.concat_ranges(overlap_starts, overlap_ends - overlap_starts)
        ] = False
        entity_hashes = arrays.hash_strings(entities).view(np.int64)
        yield _ParsedBatch(
            chunk,
            offsets,
            row_indices,
            kinds,
            starts,
            ends,
            entity_hashes,
            terms.only(term_mask),
        )


def _extract_entity_contexts(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per (document, entity) pair, with the hashes of the terms and stems in its context windows."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parsed in _parse_batches(batches, policy, all_documents=False):
            terms = parsed.terms
            forms = hash_forms(terms.vocabulary, [_STEM_LENGTH])
            mention_positions = np.searchsorted(terms.starts, parsed.starts)
            window_starts = np.maximum(
                mention_positions - policy.reach, terms.offsets[parsed.owners]
            )
            window_ends = np.minimum(
                mention_positions + policy.reach, terms.offsets[parsed.owners + 1]
            )
            contexts: dict[tuple[int, int], set[int]] = {}
            for row, entity, start, end in zip(
                parsed.owners, parsed.entities, window_starts, window_ends
            ):
                contexts.setdefault((row, entity), set()).update(
                    forms[terms.ids[start:end]].ravel().tolist()
                )
            row_indices, entities = np.array(list(contexts), np.int64).reshape(-1, 2).T
            form_lists = pa.array(map(list, contexts.values()), pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "version": parsed.rows["version"].take(row_indices),
                    "entity": entities,
                    "forms": form_lists,
                }
            )

    return docs.mapInArrow(
        extract_contexts, "version int, entity long, forms array<long>"
    )


def _find_risky_forms(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each risky ``form``, flagged ``attested`` if it has enough support to apply in documents with no entity."""
    contexts = stored(_extract_entity_contexts(docs, policy))
    cooccurrences = stored(
        contexts.select("entity", "version", F.explode("forms").alias("form"))
        .groupBy("entity", "form")
        .agg(F.count("*").alias("together"), F.count_distinct("version").alias("texts"))
        .filter(F.col("texts") >= policy.support)
    )
    mention_counts = contexts.groupBy("entity").agg(F.count("*").alias("mentions"))
    information_content = F.log(F.lit(docs.count()) / F.col("mentions"))
    pmi = information_content + F.log(F.col("together") / F.col("documents"))
    return (
        cooccurrences.join(document_frequencies(docs, [_STEM_LENGTH]), "form")
        .join(mention_counts, "entity")
        .filter((pmi > 0) & (pmi >= policy.disclosure * information_content))
        .groupBy("form")
        .agg((F.max("texts") >= policy.support_elsewhere).alias("attested"))
    )


def _find_sensitive_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the ``spans`` to redact in each document. Documents with none are omitted."""
    docs = docs.select(*build_identity_columns(), text())
    risky_forms = stored(_find_risky_forms(docs, policy))
    may_be_risky = build_form_filter(risky_forms)

    def find_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for parsed in _parse_batches(batches, policy, policy.everywhere):
            term_hashes, stem_hashes = hash_forms(
                parsed.terms.vocabulary, [_STEM_LENGTH]
            ).T
            terms = parsed.terms.only(may_be_risky(term_hashes)[parsed.terms.ids])
            stems = pc.utf8_slice_codeunits(
                terms.vocabulary.take(terms.ids), 0, _STEM_LENGTH
            )
            row_indices = np.append(
                parsed.owners, arrays.offsets_to_run_ids(terms.offsets)
            )
            yield pa.record_batch(
                {name: parsed.rows[name].take(row_indices) for name in IDENTITY_COLUMNS}
                | {
                    "kind": np.append(
                        parsed.kinds, np.full(len(stems), _ALL_KINDS.index("term"))
                    ),
                    "start": np.append(parsed.starts, terms.starts)
                    - parsed.offsets[row_indices],
                    "end": np.append(parsed.ends, terms.ends)
                    - parsed.offsets[row_indices],
                    "form": np.append(parsed.entities, term_hashes[terms.ids]),
                    "stem_form": np.append(parsed.entities, stem_hashes[terms.ids]),
                    "stem": pa.concat_arrays(
                        [pa.nulls(len(parsed.owners), pa.string()), stems]
                    ),
                    "has_entity": np.isin(row_indices, parsed.owners),
                }
            )

    schema = (
        "doc_key long, version int, kind long, start long, end long, form long, stem_form long, stem string, "
        "has_entity boolean"
    )
    kind_name = F.lit(list(_ALL_KINDS))[F.col("kind").cast("int")]
    replacement = (
        F.when(F.col("stem").isNull(), F.format_string("[%s]", kind_name))
        .when(F.col("risky_stem"), _REDACTION_PLACEHOLDER)
        .otherwise(F.format_string("%s*", "stem"))
    )
    span = F.struct(
        kind_name.alias("kind"), "start", "end", replacement.alias("replacement")
    ).alias("span")
    return (
        docs.mapInArrow(find_candidate_spans, schema)
        .join(risky_forms.withColumn("risky", F.lit(True)), "form", "left")
        .filter("stem IS NULL OR (risky AND (has_entity OR attested))")
        .join(
            risky_forms.selectExpr("form AS stem_form", "true AS risky_stem"),
            "stem_form",
            "left",
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "kind", span)))["span"].alias(
                "spans"
            )
        )
    )


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's doc_id and ``spans`` (kind, start, end, replacement), sorted by start and kind.

    A span's kind is one returned by ``find_identifiers``, or "term". Term spans never overlap the other kinds.
    Offsets are in code points, end exclusive. Null, empty or PII-free text gets an empty list.
    """
    sensitive_spans = materialise_step(
        docs.sparkSession, partial(_find_sensitive_spans, docs, policy)
    )
    joined = docs.select(*build_identity_columns(), doc_id()).join(
        sensitive_spans, IDENTITY_COLUMNS, "left"
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _replace_spans(content: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [content[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, content[cursor:]])


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return the corpus with the spans found by ``find_personal_data`` redacted.

    Overlapping spans are merged and use the first span's replacement. All rows are preserved, and null text stays null.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = spans.is_valid()
        redacted = map(
            _replace_spans,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    sensitive_spans = materialise_step(
        docs.sparkSession, partial(_find_sensitive_spans, docs, policy)
    )
    redacted_text = redact(F.make_valid_utf8(F.col("row.text").cast("string")), "spans")
    joined = wrap_rows(docs).join(
        sensitive_spans.hint("shuffle_hash"), IDENTITY_COLUMNS, "left"
    )
    return joined.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
