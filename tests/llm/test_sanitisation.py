"""Tests for PII detection against reference regexes and disclosure scores against hand-computed values.

All names, addresses and numbers here are synthetic.
"""

import math
import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.identifiers import PII_TYPES, find_identifiers
from footfall.llm.queries import personal_data
from footfall.llm.sanitisation import RedactionPolicy, revealing_terms, sanitise
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    stored,
)
from tests.support import collect_sorted_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "_",
    "+",
    "-",
    " ",
    "(",
    "1",
    "٣",
    "0255",
    "256",
    "x@y.z",
    "1.2.",
    "4111 1111",
    "1111",
]


def find_reference_pii_spans(text):
    spans = []
    for pii_type, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 16 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return spans


@pytest.fixture(scope="module")
def village(spark):
    """Build a corpus of 100 documents, 4 of which contain the same email address.

    "Zyxburg" occurs only in those 4, and "Milliner" occurs in those and one other.
    One document contains an IP address and the only occurrence of "rareword".
    """
    email_texts = [
        f"🦉 the Milliner of Zyxburg, {name}@example.org, sells"
        for name in ("ada", "Ada", "ADA", "ada")
    ]
    return make_corpus(
        spark,
        [
            *email_texts,
            "a milliner",
            *["the mill of it sells"] * 94,
            "the 10.0.0.1 rareword",
        ],
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pii_spans_match_reference_regexes(text):
    assert find_identifiers(text) == find_reference_pii_spans(text)


def test_invalid_matches_are_discarded_and_long_runs_take_linear_time():
    assert find_identifiers("4111 1111 1111 1111") == [("card", 0, 19)]
    assert find_identifiers("4111 1111 1111 1112, 1256.1.1.1, +1 555 010") == []
    assert find_identifiers("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]
    assert find_identifiers("9" * 300_000 + ".1.1.1 " + "7" * 300_000 + "@") == []


def test_disclosure_is_fraction_of_entity_information_content(village):
    actual = sorted(row.disclosure for row in revealing_terms(village).collect())
    assert actual == pytest.approx(
        [math.log((3.04 / 4.04) / (4 / 100)) / math.log(100 / 4), 1, 1, 1, 1]
    )


@pytest.mark.parametrize("n_mentions", [1, 2])
def test_redacts_terms_that_reveal_rare_identifiers(spark, n_mentions):
    docs_df = make_corpus(
        spark,
        [*["Ada Zyxburg, ada@example.org"] * n_mentions, *["Ada sells hats"] * 20],
    )
    assert collect_by_doc_id(sanitise(docs_df), "text")[0] == "Ada [REMOVED], [EMAIL]"


def test_redacts_revealing_term_far_from_identifier(spark):
    body = generate_text(2, 200)
    docs_df = make_corpus(
        spark, [*[f"Zyxburg {body} ada@example.org"] * 3, *[body] * 20]
    )
    assert (
        collect_by_doc_id(sanitise(docs_df), "text")[0] == f"[REMOVED] {body} [EMAIL]"
    )


def test_disclosure_scores_match_brute_force(spark):
    rng = random.Random(7)
    docs = [[f"w{rng.randrange(4 * n + 1):x}" for _ in range(25)] for n in range(60)]
    docs[:20] = [
        [f"n{n % 9}", *doc, f"p{n % 9}@x.example"] for n, doc in enumerate(docs[:20])
    ]
    docs += [
        docs[3],
        docs[3],
        ["a@x.example", "b@x.example", "ab", *docs[5]],
        *[["wff"]] * 400,
    ]
    docs += [[f"n{n}"] for n in range(9) for _ in range(n)]
    inverted_index = {
        word: {n for n, doc in enumerate(docs) if word in doc}
        for word in set().union(*docs)
    }

    def compute_disclosure(entity_docs, term_docs):
        prior = len(entity_docs) / len(docs)
        return math.log(
            (len(entity_docs & term_docs) - 1 + prior)
            / (len(term_docs) - 1 + prior)
            / prior
        ) / -math.log(prior)

    entities = [doc_ids for word, doc_ids in inverted_index.items() if "@" in word]
    terms = [doc_ids for word, doc_ids in inverted_index.items() if "@" not in word]
    max_scores = [
        max(
            (compute_disclosure(entity, term) for entity in entities if entity & term),
            default=0,
        )
        for term in terms
    ]
    expected = sorted(score for score in max_scores if score >= 0.6)
    actual_df = revealing_terms(
        make_corpus(spark, map(" ".join, docs)), RedactionPolicy(max_disclosure=0.6)
    )
    assert len(set(expected)) > 5 and sorted(
        row.disclosure for row in actual_df.collect()
    ) == pytest.approx(expected)


def test_single_chance_cooccurrence_is_not_flagged(spark):
    docs_df = make_corpus(
        spark, ["the quince ada@example.org", "the quince", *["the mill"] * 2000]
    )
    assert revealing_terms(docs_df).collect() == []


@pytest.mark.parametrize("broadcast_terms", [0, 100])
def test_revealing_terms_are_generalised_if_safe_otherwise_removed(
    village, broadcast_terms
):
    rows = (
        sanitise(village, broadcast_terms=broadcast_terms).orderBy("doc_id").collect()
    )
    assert rows[0].text == "🦉 the Mil* of [REMOVED], [EMAIL], sells"
    assert rows[0].spans == [
        ("email", 27, 42),
        ("generalised", 6, 14),
        ("removed", 18, 25),
    ]
    assert [row.text for row in rows[4:]] == [
        "a mil*",
        *["the mill of it sells"] * 94,
        "the [IP] [REMOVED]",
    ]


def test_redacts_revealing_terms_in_documents_without_pii_by_default(village):
    assert collect_by_doc_id(sanitise(village), "spans")[4] == [("generalised", 2, 10)]
    assert (
        collect_by_doc_id(sanitise(village, RedactionPolicy(everywhere=False)), "text")[
            4
        ]
        == "a milliner"
    )


def test_policy_controls_threshold_scope_and_protected_entities(village):
    assert (
        collect_by_doc_id(sanitise(village, RedactionPolicy(everywhere=True)), "text")[
            4
        ]
        == "a mil*"
    )
    lenient_policy = RedactionPolicy(protected=("zyxburg",), max_disclosure=0.95)
    assert (
        collect_by_doc_id(sanitise(village, lenient_policy), "text")[0]
        == "🦉 the Milliner of [PROTECTED], [EMAIL], sells"
    )


@pytest.mark.parametrize("broadcast_terms", [-1, 100])
def test_handles_edge_case_rows(spark, broadcast_terms):
    long_text = generate_text(1, 50_000)
    docs_df = add_conflicting_columns(
        make_corpus(
            spark,
            [
                *EDGE_CASE_TEXTS,
                "+1 10.20.30.40",
                long_text,
                f"{long_text} Zyxburg a@b.example",
            ],
        )
    )
    result_df = sanitise(docs_df.union(docs_df), broadcast_terms=broadcast_terms)
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "spans"]
    expected = [
        *EDGE_CASE_TEXTS,
        "[PHONE]",
        long_text,
        f"{long_text} [REMOVED] [EMAIL]",
    ]
    assert collect_sorted_rows(result_df.select("text")) == collect_sorted_rows(
        [text] for text in expected * 2
    )
    assert (
        sanitise(make_corpus(spark, []), broadcast_terms=broadcast_terms).collect()
        == []
    )


def test_entity_in_every_document_has_no_revealing_terms(spark):
    assert (
        revealing_terms(make_corpus(spark, ["write to a@b.example"] * 5)).collect()
        == []
    )


def test_report_matches_reference_spans_on_sample_data(spark, sample_data):
    report = {row.doc_id: row for row in personal_data(spark, sample_data).collect()}
    for doc in stored(sample_data, "documents"):
        spans, row = find_reference_pii_spans(doc["text"]), report[doc["doc_id"]]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{pii_type}"] for pii_type in PII_TYPES] == [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        ]
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
