import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm.jobs import source_mix
from starloom.llm.mixing import (
    MixingConfig,
    assign_cyclic_weights,
    compute_mixing_plan,
    resample_documents,
)
from tests.llm.brute_force import compute_mix_targets, split_words
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    DATA_FOLDER,
    read_sample_rows,
    create_empty_documents,
    create_edge_case_documents,
    collect_edge_case_results,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"
RESULT_COLUMNS = ("source", "text", "size", "source_size", "target", "copies")


def assert_mix_meets_targets(
    rows: list[tuple], weights: dict, config: MixingConfig, slack: float = 0.5
) -> None:
    """Assert that each source's target matches the brute-force reference and is met.

    The tolerance is ``slack`` times the word count of the source's longest document.
    """
    rows_by_source = defaultdict(list)
    for source, text, size, *rest in rows:
        assert size == len(split_words(text))
        rows_by_source[source].append((size, *rest))
    totals = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    expected = compute_mix_targets(
        totals, weights, config.share * sum(totals.values()), config.max_copies
    )
    for source, source_rows in rows_by_source.items():
        sizes, source_sizes, targets, copies = np.array(source_rows).T
        assert set(source_sizes) == {totals[source]}
        assert targets == pytest.approx(expected[source])
        assert abs(sizes @ copies - expected[source]) <= slack * sizes.max() + 1e-6
        assert copies.max() <= min(
            config.max_copies, copies[sizes > 0].min(initial=9) + 1
        )


def generate_corpus(counts_by_source: dict, sizes: range | tuple) -> list[tuple]:
    rng = random.Random(0)
    sources = Counter(counts_by_source).elements()
    return [
        (doc_id, "w " * rng.choice(sizes), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "recipe", [MixingConfig(), MixingConfig(share=5, max_copies=2, length_bias=0)]
)
def test_targets_are_redistributed_and_met(strained, recipe):
    rows = generate_corpus(
        {"hot": 600, "tiny": 3, "small": 70, None: 150, "unwanted": 9}, range(60)
    )
    weights = {"hot": 1, "tiny": 3, "small": 1.5, None: 2}
    weights_df = create_df(
        strained, WEIGHTS_SCHEMA, [*weights.items(), ("unwanted", None), ("absent", 9)]
    )
    plan_df = compute_mixing_plan(
        create_df(strained, DOCUMENTS_SCHEMA, rows), weights_df, recipe
    )
    assert_mix_meets_targets(
        collect_sorted_rows(plan_df, *RESULT_COLUMNS), weights, recipe
    )


def test_samples_have_fixed_size_and_match_inclusion_probabilities(spark):
    sizes = [1, 1, 2, 4] * 5 + [40]
    rows = [(n, "w " * sizes[n % 21], "en", str(n // 21)) for n in range(21 * 300)]
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    config = MixingConfig(share=62 / 80, length_bias=1, fixed="documents")
    sampled_rows = collect_sorted_rows(
        resample_documents(
            documents_df, assign_cyclic_weights(documents_df, [1]), config
        )
    )
    assert set(Counter(source for *_, source in sampled_rows).values()) == {9}
    counts_by_size = Counter(len(text.split()) for _, text, *_ in sampled_rows)
    inclusion_rates = [
        counts_by_size[size] / (300 * sizes.count(size)) for size in (1, 2, 4, 40)
    ]
    assert inclusion_rates == pytest.approx([0.2, 0.4, 0.8, 1], abs=0.03)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    documents_df = create_df(
        spark, DOCUMENTS_SCHEMA, generate_corpus({"web": 300}, range(1, 30))
    )

    def collect_sample(num_partitions: int, seed: int) -> list[tuple]:
        weights_df = create_df(spark, WEIGHTS_SCHEMA, [("web", 1)])
        config = MixingConfig(share=0.5, seed=seed)
        return collect_sorted_rows(
            resample_documents(
                documents_df.repartition(num_partitions), weights_df, config
            )
        )

    assert (
        collect_sample(2, seed=0)
        == collect_sample(5, seed=0)
        != collect_sample(5, seed=1)
    )


def test_handles_edge_case_rows(strained):
    documents_df = create_edge_case_documents(strained)
    weights_df = assign_cyclic_weights(documents_df, [1, 2, 3])
    expected = {"": 1, "books": 2, "empty": 3, "long": 1, "web": 2, "ünï": 3, None: 1}
    assert dict(collect_sorted_rows(weights_df)) == expected
    assert_mix_meets_targets(
        collect_edge_case_results(
            compute_mixing_plan(documents_df, weights_df), *RESULT_COLUMNS
        ),
        expected,
        MixingConfig(),
        slack=1,
    )


def test_handles_empty_input(spark):
    documents_df = create_empty_documents(spark)
    assert (
        collect_sorted_rows(
            compute_mixing_plan(documents_df, assign_cyclic_weights(documents_df, [1]))
        )
        == []
    )


def test_job_meets_targets_without_python_udfs(spark):
    result_df = source_mix(spark, DATA_FOLDER)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    documents_by_id = {
        doc_id: rest
        for doc_id, *rest in read_sample_rows("documents", "doc_id", "source", "text")
    }
    rows = [
        (*documents_by_id[doc_id], *rest, sampled_size / rest[0])
        for doc_id, *rest, sampled_size in collect_sorted_rows(result_df)
    ]
    sources = sorted({source for source, _ in documents_by_id.values()})
    assert_mix_meets_targets(
        rows, {source: 1 + n % 3 for n, source in enumerate(sources)}, MixingConfig()
    )
