"""Tests that constant-based and join-based lookups return the same entries for arrays of terms."""

import pytest

from foldline.operators import sentiment
from foldline.operators.sentiment import TermLookup
from tests.comparing import assert_rows

TERM_ENTRIES = {
    "plain": [0.5, None],
    'quote"and\\': [float("inf"), float("nan")],
    "café🙂": [-0.25],
    "": [],
    "unweighted": None,
    **{f"word{i}": [float(i)] for i in range(50)},
}


@pytest.mark.parametrize("entries", [TERM_ENTRIES, {}], ids=["filled", "empty"])
@pytest.mark.parametrize("max_terms", [1000, -1], ids=["constant", "join"])
def test_lookup_returns_matching_entry_for_each_term(
    table, monkeypatch, entries, max_terms
):
    monkeypatch.setattr(sentiment, "_MAX_CONSTANT_TERMS", max_terms)
    lookup = TermLookup(
        table("_term string, _entry array<float>", [*entries.items(), (None, [1.0])])
    )
    documents = list(enumerate([[*TERM_ENTRIES, "unknown", "plain"], ["PLAIN"], []]))
    result_df = lookup.attach(
        table("id long, _terms array<string>", documents), "id"
    ).select("id", "_entries")
    assert_rows(
        result_df,
        [
            (doc_id, [entries.get(term) for term in terms])
            for doc_id, terms in documents
        ],
    )
