"""Tests that the q-gram filter finds every match a full alignment finds and keeps clean documents."""

import random
import re
from unittest import mock

import numpy as np
import pytest

from footfall.llm import decontamination
from footfall.llm.decontamination import LeakCriteria, drop_leaking, find_leaks
from footfall.llm.queries import benchmark_leaks
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    stored,
)
from tests.support import make_df, collect_sorted_rows


def benchmark(spark, texts):
    return make_df(spark, enumerate(texts), "item_id long, text string")


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, using full dynamic programming."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def corrupt_text(text, n_edits, rng):
    """Deliberately corrupt the text with random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "z", "z" + text[position]])
            + text[position + 1 :]
        )
    return text


def test_finds_exactly_the_matches_within_max_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 300)
    rng = random.Random(4)
    criteria = LeakCriteria(passage_chars=60, error_rate=0.12, q=4, min_chars=12)

    def random_string(length):
        return "".join(rng.choices("abcé", k=length))

    items = [random_string(n) for n in (12, 25, 41, 60, 60)]
    texts = [
        random_string(n % 30)
        + corrupt_text(rng.choice(items), n % 11, rng)
        + random_string(n % 17)
        for n in range(300)
    ]
    texts += [
        items[3][:30],
        items[3][30:],
        items[4][:25] + "z" * 7 + items[4][25:],
        items[4][:25] + items[4][32:],
    ]
    expected = [
        (doc_id, item_id, 1, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_substring_edit_distance(item, text)) <= int(0.12 * len(item))
    ]
    assert 100 < len(expected) < 250
    assert (
        collect_sorted_rows(
            find_leaks(make_corpus(spark, texts), benchmark(spark, items), criteria)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            find_leaks(
                make_corpus(spark, texts),
                benchmark(spark, items),
                criteria,
                block_chars=70,
            )
        )
        == expected
    )


def test_finds_verbatim_excerpts_at_every_offset(spark):
    item = "".join(random.Random(5).choices("abcdefghij", k=200))
    docs = make_corpus(spark, [item[start : start + 64] for start in range(137)])
    assert collect_by_doc_id(
        find_leaks(docs, benchmark(spark, [item])), "edits"
    ) == dict.fromkeys(range(137), 0)
    assert drop_leaking(docs, benchmark(spark, [item])).collect() == []


def test_edited_excerpts_match_full_alignment_of_every_passage(spark):
    rng = random.Random(6)
    item = "".join(rng.choices("abcé", k=100))
    texts = [
        "y" * (start % 7)
        + corrupt_text(item[start : start + 64 + start % 3], n_edits, rng)
        for start in range(37)
        for n_edits in (3, 6, 8)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        if match_distances := [
            edits
            for start in range(37)
            if (edits := min_substring_edit_distance(item[start : start + 64], text))
            <= 6
        ]:
            expected.append((doc_id, 0, len(match_distances), min(match_distances)))
    assert 74 <= len(expected) < len(texts)
    assert (
        collect_sorted_rows(
            find_leaks(make_corpus(spark, texts), benchmark(spark, [item]))
        )
        == expected
    )


def test_drops_reformatted_partial_and_long_document_leaks(spark):
    item = "Straße " + generate_text(1, 40)
    contaminated = [
        item.upper().replace(" ", ",\n  "),
        f"{generate_text(2, 50)} {item[70:170]}",
        f"{generate_text(3, 60_000)} {item}",
    ]
    clean = [
        f"{generate_text(4, 50)} {item[70:110]} {generate_text(5, 9)}",
        "Yes.",
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(make_corpus(spark, [*contaminated, *clean]))
    decontaminated = drop_leaking(
        docs.union(docs), benchmark(spark, [None, "", "yes", item, item])
    )
    assert decontaminated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(decontaminated.select("text")) == collect_sorted_rows(
        [text] for text in clean * 2
    )


@pytest.mark.parametrize("block_chars", [30, 10_000])
def test_short_items_require_exact_whole_word_match_or_are_skipped_with_warning(
    spark, block_chars
):
    items = benchmark(
        spark,
        [
            "yes",
            "Who wrote Hamlet?",
            "2 + 2",
            "who wrote hamlet",
            None,
            generate_text(7, 20),
        ],
    )
    contaminated = ["So: WHO wrote\n'Hamlet'? Tell me.", "2+2"]
    clean = [
        "who wrote hamlets",
        "whowho wrote hamlet",
        "who wrote hamlat",
        "who wrote",
        "hamlet",
        "12 + 2",
        "Yes.",
    ]
    docs = make_corpus(spark, [*contaminated, *clean])
    with pytest.warns(UserWarning, match="too short to search: 2$"):
        assert collect_sorted_rows(
            find_leaks(docs, items, block_chars=block_chars)
        ) == [(0, 1, 1, 0), (0, 3, 1, 0), (1, 2, 1, 0)]
    with pytest.warns(UserWarning, match="too short to search: 2$"):
        decontaminated = drop_leaking(docs.coalesce(1), items, block_chars=block_chars)
    assert collect_sorted_rows(decontaminated.select("text")) == collect_sorted_rows(
        [text] for text in clean
    )


def test_handles_null_ids_and_empty_tables(spark):
    item = generate_text(6, 8)
    null_id_docs = make_df(spark, [(None, item)], "doc_id long, text string")
    items = null_id_docs.withColumnRenamed("doc_id", "item_id")
    assert collect_sorted_rows(find_leaks(null_id_docs, items)) == [(None, -1, 1, 0)]
    assert (
        drop_leaking(null_id_docs, items).collect()
        == find_leaks(make_corpus(spark, []), items).collect()
        == []
    )
    assert drop_leaking(null_id_docs, benchmark(spark, [])).count() == 1


@pytest.mark.parametrize("item_id", [7, None])
def test_items_with_duplicate_ids_are_broadcast_in_bounded_blocks(spark, item_id):
    texts = [generate_text(n, 20)[:59] + "a" for n in range(30)]
    items = make_df(
        spark, [(item_id, text) for text in texts], "item_id long, text string"
    )
    docs = make_corpus(spark, [f"{min(texts)} {max(texts)}", generate_text(99, 50)])
    with mock.patch.object(
        decontamination, "share", wraps=decontamination.share
    ) as broadcast_spy:
        blockwise_leaks = collect_sorted_rows(find_leaks(docs, items, block_chars=600))
    assert (
        max(call.args[1].lengths.sum() for call in broadcast_spy.call_args_list)
        < 600 + 60
    )
    assert (
        blockwise_leaks
        == collect_sorted_rows(find_leaks(docs, items))
        == [(0, item_id or -1, 1, 0)] * 2
    )


@pytest.mark.parametrize("block_chars", [150, 10_000])
def test_drops_leaks_without_shuffling_documents(spark, block_chars):
    items = [generate_text(n, 12) for n in range(6)]
    clean = [*EDGE_CASE_TEXTS, *[generate_text(99, 50)] * 20]
    docs = add_conflicting_columns(
        make_corpus(
            spark, [*(f"{generate_text(50, 30)} {item}" for item in items), *clean]
        )
    )
    decontaminated = drop_leaking(
        docs, benchmark(spark, items), block_chars=block_chars
    )
    assert decontaminated.columns == docs.columns and collect_sorted_rows(
        decontaminated.select("text")
    ) == collect_sorted_rows([text] for text in clean)
    plan = decontaminated._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("is_leaking(") == 1


def test_contamination_report_on_sample_data(spark, large_data):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].casefold()))

    items = [normalize_text(row) for row in stored(large_data, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row) for row in stored(large_data, "documents")
    }
    flags = collect_by_doc_id(benchmark_leaks(spark, large_data), "contaminated")
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        flags.keys() == texts.keys()
        and exact_match_ids
        and all(flags[doc_id] for doc_id in exact_match_ids)
    )
    for doc_id in {doc_id for doc_id, flag in flags.items() if flag} - exact_match_ids:
        assert any(
            item[start : start + 30] in texts[doc_id]
            for item in items
            for start in range(len(item) - 29)
        )
