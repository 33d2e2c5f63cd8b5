"""Tests for source mixing against hand-computed targets and the optimality conditions of entropy balancing."""

import math
import random
from collections import Counter
from itertools import cycle, groupby
from operator import itemgetter
from unittest import mock

import pytest

from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import records, values
from tickloom.llm import mixing
from tickloom.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix

# Of the 15,000-word budget, 'a' would get 3/9 but is capped at 2,000. The null source would then get 3/6 of the
# remainder but is capped at 4,000. The other two sources split the remaining 9,000 in a 1:2 ratio.
SOURCE_WORDS = {"a": 1000, "b": 3500, "é": 3500, None: 2000}
TARGETS = {"a": 2000, "b": 3000, "é": 6000, None: 4000}


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(0), []
    for source, remaining_words in SOURCE_WORDS.items():
        while remaining_words:
            size = min(remaining_words, round(rng.lognormvariate(3, 1)))
            rows.append((len(rows), "w w\x0b" * size, None, source))
            remaining_words -= size
    return rows


def collect_mix_plan(docs):
    return records(
        plan_mix(docs, assign_round_robin_weights(docs, (3, 1, 2)), 1.5).orderBy(
            "doc_id"
        )
    )


@pytest.fixture(scope="module")
def plan(spark, corpus):
    return collect_mix_plan(documents(spark, corpus))


def test_expected_and_sampled_sizes_match_targets_within_tolerance(plan):
    for source, rows in groupby(plan, itemgetter("source")):
        rows, target = list(rows), TARGETS[source]
        assert {(row["source_size"], round(row["target"], 6)) for row in rows} == {
            (SOURCE_WORDS[source], target)
        }
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, rel=1e-3
        )
        assert sum(row["taken"] for row in rows) == pytest.approx(target, rel=0.01)
    assert all(
        abs(row["copies"] - row["rate"]) < 1
        and row["taken"] == row["copies"] * row["size"]
        for row in plan
    )


def test_log_odds_are_proportional_to_size_within_source(plan):
    for source in ("b", "é"):
        slopes = [
            math.log(row["rate"] / (2 - row["rate"])) / row["size"]
            for row in plan
            if row["source"] == source
        ]
        assert slopes == pytest.approx([slopes[0]] * len(slopes), rel=1e-4) and (
            slopes[0] > 0
        ) == (source == "é")


def test_plan_is_unchanged_by_repartitioning_and_salted_joins(spark, corpus, plan):
    with mock.patch.object(mixing, "BROADCAST_ROWS", 0):
        assert collect_mix_plan(documents(spark, corpus[::-1], partitions=3)) == plan


def test_assigns_weights_round_robin_in_code_point_order_across_slices(
    spark, slice_size
):
    slice_size(20)
    sources = [
        *sorted(["", "Z", "\uffff", "\U0001f600", *(f"host{n}" for n in range(300))]),
        None,
    ]
    docs = documents(
        spark, [(n, "", None, source) for n, source in enumerate(sources * 2)]
    )
    source_weights = values(
        assign_round_robin_weights(docs, (3, 1, 2)), "source", "weight"
    )
    assert Counter(source_weights) == Counter(zip(sources, cycle((3, 1, 2))))


def test_handles_edge_case_rows_and_zero_or_missing_weights(spark):
    docs = make_edge_case_documents(spark)
    weights = spark.sql("values ('s', 1), (null, 1), ('t', 0) as w(source, weight)")
    plan = plan_mix(docs, weights, max_copies=3)
    expected_copies = {None: 3, 4: 3, 7: 6, 8: 3}
    assert values(plan, "size", order=["doc_id"])[2:] == [
        0,
        0,
        0,
        2,
        120_000,
        1,
        40,
        40,
        30,
        30,
    ]
    assert (
        dict(
            values(
                plan.groupBy("doc_id").sum("copies").toDF("id", "n").where("n > 0"),
                "id",
                "n",
            )
        )
        == expected_copies
    )
    mixed = apply_mix(docs, plan)
    assert (
        mixed.columns == docs.columns
        and Counter(values(mixed, "doc_id")) == expected_copies
    )
