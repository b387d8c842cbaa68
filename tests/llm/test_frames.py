"""Test joining a corpus to materialized results that are too large to broadcast."""

import re

import pytest

from starsift.llm import frames
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, plan_of

ROWS = [
    *((doc_id, generate_text(doc_id, 5)) for doc_id in range(2000)),
    *make_edge_case_documents(),
]


@pytest.mark.parametrize("how", ["left", "anti"])
@pytest.mark.parametrize("size", [1, 10**7], ids=["one block", "mostly empty blocks"])
def test_joins_only_prefiltered_candidate_rows(
    spark, configure, monkeypatch, how, size
):
    configure(NO_BROADCAST_SETTINGS)
    packed_df = frames.pack_rows(documents(spark, ROWS))
    keys_df = (
        packed_df.filter("key.doc_id % 10 = 9 OR row.text IS NULL")
        .select("key")
        .distinct()
    )
    lookup_table = frames.store(keys_df.selectExpr("key", "7 AS verdict"))._replace(
        size=size
    )
    candidate_counts = []
    original_look_up = frames.look_up

    def look_up_spy(candidates_df, *args, **kwargs):
        candidate_counts.append(candidates_df.count())
        return original_look_up(candidates_df, *args, **kwargs)

    monkeypatch.setattr(frames, "look_up", look_up_spy)
    joined_df = lookup_table.joined_in_place(packed_df, "key", how)
    assert not re.search(
        "LeftAnti|ENSURE_REQUIREMENTS", plan_of(joined_df)
    ), "one shuffle, filtered"
    assert_same_rows(joined_df, packed_df.join(lookup_table.rows, "key", how))
    assert lookup_table.count < sum(candidate_counts) < 1.2 * lookup_table.count
