import random
from collections import Counter

import pytest

from series_lake.llm import queries
from series_lake.llm.mixing import MixtureConfig, mix_sources, plan_mix
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    load_sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def expected_targets(sizes, mixture):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: mixture.weights[i % len(mixture.weights)]
        for i, source in enumerate(sources)
    }
    targets, remaining_budget = {}, mixture.total_share * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > mixture.max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = mixture.max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def assert_exact_budgets(plan, mixture):
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row.size and row.taken % row.size)
    targets = expected_targets(sizes, mixture)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and truncated_docs[row.source] <= 1
        )
        epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert (
            epochs * row.size
            <= row.taken
            <= min(epochs + 1, mixture.max_epochs) * row.size
        )


def make_skewed_rows():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Z", "a", "é", "😀", "\uffff", "", None]
    return [
        (doc_id, prose(doc_id, rng.randint(0, 40)), "en", rng.choice(sources))
        for doc_id in range(400)
    ]


def test_query_meets_every_source_budget(spark, data_root):
    plan = queries.source_mix(spark, str(data_root / "sf0.01")).collect()
    sizes = [
        (doc_id, len(split_words(text)))
        for doc_id, text, *_ in load_sample_documents(data_root / "sf0.01")
    ]
    assert_same_rows([(row.doc_id, row.size) for row in plan], sizes)
    assert_exact_budgets(plan, queries.TRAINING_MIXTURE)


def test_plan_depends_on_seed_but_not_partitioning(spark, set_conf):
    docs = documents(spark, make_skewed_rows())
    mixture = queries.TRAINING_MIXTURE
    plan = plan_mix(docs, mixture).collect()
    assert_exact_budgets(plan, mixture)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(plan_mix(docs.repartition(5, "text"), mixture), plan)
    assert set(
        plan_mix(docs, MixtureConfig((5, 2, 1), 1.5, 2, seed=1)).collect()
    ) != set(plan)


def test_mixed_corpus_word_counts_match_plan(spark):
    rows = make_skewed_rows()
    docs = documents(spark, rows)
    mixture = MixtureConfig({"hot": 1, "a": 1, None: 2, "absent": 9}, 0.5, 3)
    word_counts = Counter()
    for row in mix_sources(docs, mixture).collect():
        assert (
            rows[row.doc_id][1].startswith(row.text)
            and row.source in ("hot", "a", None)
            and row.epoch < 3
        )
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in plan_mix(docs, mixture).collect()}
    )
    assert word_counts.total() == pytest.approx(
        0.5 * sum(len(split_words(row[1])) for row in rows), abs=2
    )


def test_treats_each_edge_case_row_as_separate_document(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    plan = plan_mix(docs, queries.TRAINING_MIXTURE).collect()
    assert len(plan) == len(make_edge_case_rows())
    assert_exact_budgets(plan, queries.TRAINING_MIXTURE)
    upsampled = mix_sources(
        docs, MixtureConfig((1,), total_share=9, max_epochs=2)
    ).collect()
    assert_same_rows(
        [row[:2] for row in upsampled],
        2 * [row[:2] for row in make_edge_case_rows() if split_words(row[1])],
    )
    assert_conflicting_columns_preserved(upsampled)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    assert [
        row.taken for row in plan_mix(docs, queries.TRAINING_MIXTURE).collect()
    ] == [0] * len(rows)
    assert mix_sources(docs, queries.TRAINING_MIXTURE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"web": -1})
