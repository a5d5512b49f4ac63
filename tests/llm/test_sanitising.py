"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import queries
from matinee.llm.identifiers import (
    IDENTIFIER_KINDS,
    PREFILTER_PATTERN,
    find_identifiers,
)
from matinee.llm.sanitising import RedactionPolicy, find_personal_data, sanitise
from tests.llm.corpora import (
    sort_rows,
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    "4111 1111 1111 1111",
    "0000",
    "a@b.c",
    "10.0.0.1",
    "256",
    "+1 (555) 010-",
    "é",
    *"01 .-@+(a_",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_pii_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not reference_pii_spans(text)


def test_find_identifiers_handles_long_character_runs():
    text = (
        "a" * 10**6 + " " + "7" * 10**6 + " x " + "0" * 5000 + "1.2.3.4 me@example.org"
    )
    assert [span.kind for span in find_identifiers(text)] == ["email", "ip"]


def make_clinic_rows() -> list[tuple]:
    """Build rows where an email always co-occurs with a common word and two rare words, one with a common stem."""
    rows = [
        (
            doc_id,
            "ka lo 🎬 Zyxwell the pat@example.org kaloberg ka" + "!" * (doc_id % 2),
        )
        for doc_id in range(100, 120)
    ]
    rows += [
        (doc_id, f"ka lo the kalomi {generate_text(doc_id, 30)}")
        for doc_id in range(200, 500)
    ]
    return rows + [
        (600, "Ask Zyxwell."),
        (601, "the oddity 10.0.0.1"),
        (602, "the oddity 10.0.0.1"),
    ]


def test_sanitise_generalises_or_removes_disclosing_terms_and_preserves_other_data(
    spark,
):
    def get_expected_text(text: str | None) -> str | None:
        masked = text and text.replace(
            "Zyxwell the pat@example.org kaloberg", "[removed] the [email] kalo*"
        )
        masked = masked and masked.replace("Ask Zyxwell.", "Ask [removed].")
        return masked and masked.replace("oddity 10.0.0.1", "[removed] [ip]")

    rows = make_clinic_rows() + make_edge_case_rows()
    assert sort_rows(sanitise(corpus(spark, rows))) == with_conflicting_columns(
        [(doc_id, get_expected_text(text)) for doc_id, text in rows]
    )


def test_redacting_term_in_document_without_identifiers_requires_support_from_distinct_texts(
    spark,
):
    duplicate_rows = [(doc_id, "the Quorvane 10.0.0.2") for doc_id in range(700, 720)]
    docs_df = corpus(
        spark,
        [
            *make_clinic_rows(),
            *duplicate_rows,
            (720, "Ask Quorvane."),
            (721, "🎬 kaloberg"),
        ],
    )

    spans_by_doc = dict(find_personal_data(docs_df).collect())
    assert spans_by_doc[600] == [("term", 4, 11, "[removed]")] and spans_by_doc[
        721
    ] == [("term", 2, 10, "kalo*")]
    assert [span.kind for span in spans_by_doc[700]] == ["term", "ip"]
    assert not any(spans_by_doc[doc_id] for doc_id in [720, *range(200, 500)])
    strict_spans_by_doc = dict(
        find_personal_data(docs_df, RedactionPolicy(support_elsewhere=1)).collect()
    )
    assert strict_spans_by_doc[720] == [("term", 4, 12, "[removed]")]


def test_policy_configures_threshold_scope_and_custom_names(spark):
    def get_sanitised_texts(policy: RedactionPolicy) -> dict:
        return dict(
            sanitise(corpus(spark, make_clinic_rows()), policy)
            .select("doc_id", "text")
            .collect()
        )

    corpus_wide_texts = get_sanitised_texts(
        RedactionPolicy(names=("The Oddity",), everywhere=True)
    )
    assert (corpus_wide_texts[600], corpus_wide_texts[601]) == (
        "Ask [removed].",
        "[name] [ip]",
    )
    lenient_texts = get_sanitised_texts(RedactionPolicy(disclosure=1.0, support=2))
    assert (lenient_texts[100], lenient_texts[601]) == (
        "ka lo 🎬 Zyxwell the [email] kalo* ka",
        "the oddity [ip]",
    )


def test_reports_all_overlapping_spans_with_code_point_offsets(spark):
    rows = [
        (1, "é🎬 1.2.3.4@example.org"),
        (1, "é🎬 1.2.3.4@example.org"),
        (1, "clean é"),
        (None, "+4111 1111 1117"),
    ]
    actual = find_personal_data(corpus(spark, [*rows, (2, None)])).collect()
    overlapping_spans = [("email", 3, 22), ("ip", 3, 10)]
    expected = [
        (1, overlapping_spans),
        (1, overlapping_spans),
        (1, []),
        (2, []),
        (None, [("phone", 0, 15), ("card", 1, 15)]),
    ]
    assert sort_rows(
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in actual
    ) == sort_rows(expected)


def test_pii_query_reports_all_identifiers_and_no_spans_for_clean_documents(
    spark, data_root
):
    texts = dict(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.personal_data_spans(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(texts) and any("term" in row.spans for row in rows)
    for row in rows:
        spans = sorted(reference_pii_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if not span.startswith("term")
        ] == (serialised_spans or [""])
