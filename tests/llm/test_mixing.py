import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, with_row_limit, write_tables
from tests.support import assert_rows, raw_rows
from trialtide.llm import cube_method, jobs, mixing
from trialtide.llm.mixing import MixConfig, mix_documents, plan_mix

SOURCE_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight int"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.integers(0, 30, 60))
    inclusion_probs = rng.random(60)
    flight_results = np.array(
        [cube_method.run_flight_phase(inclusion_probs, sizes, rng) for _ in range(2000)]
    )
    assert ((flight_results > 0) & (flight_results < 1)).sum(
        axis=1
    ).max() <= cube_method.LANDING_UNITS
    assert np.allclose(flight_results.sum(axis=1), inclusion_probs.sum())
    assert np.allclose(flight_results @ sizes, inclusion_probs @ sizes)
    assert np.abs(flight_results.mean(axis=0) - inclusion_probs).max() < 0.04

    selection = cube_method.run_landing_phase(flight_results[0], sizes, rng)
    assert set(selection) == {0, 1} and abs(selection.sum() - inclusion_probs.sum()) < 2
    assert abs(selection @ sizes - inclusion_probs @ sizes) <= sizes.max() / 2


def test_skewed_source_is_balanced_in_blocks_regardless_of_partitioning(table):
    rng = random.Random(0)
    rows = [
        (key, "w " * rng.randint(1, 200), "hot" if key % 5 else "cold")
        for key in range(1000)
    ]
    docs = table(rows, SOURCE_DOCUMENTS_SCHEMA)
    weights = table([("hot", 2), ("cold", 1)], WEIGHTS_SCHEMA)
    config = MixConfig(total=0.8, block_rows=64)
    plan = plan_mix(docs, weights, config).collect()
    assert sorted(row.doc_id for row in plan) == list(range(1000))
    for source in ("hot", "cold"):
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 100
        )
    assert_rows(plan_mix(docs.repartition(3), weights, config), plan)


def test_duplicate_rows_are_distributed_across_blocks(table, tiny_tasks, monkeypatch):
    balancer = mixing._balancer
    monkeypatch.setattr(
        mixing, "_balancer", lambda seed: with_row_limit(balancer(seed), 128)
    )
    docs = table([(1, "same words", "a")] * 500, SOURCE_DOCUMENTS_SCHEMA)
    plan = plan_mix(docs, table([("a", 1)], WEIGHTS_SCHEMA), MixConfig(block_rows=64))
    assert_rows(plan.groupBy("copies").count(), [(1, 250), (2, 250)])


def test_job_redistributes_excess_from_capped_sources(spark, tmp_path):
    # Source weights are 5, 2, 1, 5 and 2 in code point order. The budget is 1.5 * 100 words.
    sizes = {"B": 10, "a": 20, "b": 30, "é": 0, None: 40}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    rows = [
        (key, " one\xa0word\x0btwo\n", "en", source)
        for key, source in enumerate(sources)
    ]
    data_dir = write_tables(
        tmp_path, documents=[*rows, (98, None, "en", "é"), (99, "", "en", "a")]
    )
    targets = {"B": 20.0, "a": 40.0, "b": 30.0, "é": 0.0, None: 60.0}
    mixed = jobs.mix_sources(spark, data_dir)
    assert_rows(
        mixed.groupBy("source", "source_size", "target").sum("size", "taken"),
        [
            (name, sizes[name], target, sizes[name], int(target))
            for name, target in targets.items()
        ],
    )
    assert mixed.count() == 52 and mixed.filter("taken > 2 * size").isEmpty()


def test_upsampling_replicates_edge_case_rows_unchanged(table):
    rows = [
        (1, "word " * 200_000, None, "clash"),
        *[(2, "given twice", None, None)] * 2,
        (2, "same id", None, None),
        (None, None, None, None),
    ]
    docs = table(
        [*rows, (3, "no weight", "unlisted", None)],
        f"{SOURCE_DOCUMENTS_SCHEMA}, copies string",
    )
    mixed = mix_documents(
        docs, table([(None, 1)], WEIGHTS_SCHEMA), MixConfig(total=3.0)
    )
    assert Counter(map(tuple, mixed.collect())) == Counter(rows * 2)


def test_empty_input(spark, tmp_path):
    assert jobs.mix_sources(spark, write_tables(tmp_path)).collect() == []


def test_sampled_source_sizes_approximate_targets(spark, sample_dir):
    source_totals = (
        jobs.mix_sources(spark, sample_dir)
        .groupBy("source", "target")
        .sum("taken", "size")
    )
    _, targets, sampled_sizes, sizes = zip(*source_totals.collect())
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def exact_targets(sizes: Counter) -> dict:
    """Allocate the budget by weight, cap each source at twice its size and redistribute the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(3, 2) * sum(sizes.values())
    while remaining:
        uncapped_weights = {
            name: weights[name] for name in sizes if targets[name] < 2 * sizes[name]
        }
        unit_share = remaining / sum(uncapped_weights.values())
        remaining = 0
        for name, weight in uncapped_weights.items():
            allocation = targets[name] + unit_share * weight
            targets[name] = min(allocation, 2 * sizes[name])
            remaining += allocation - targets[name]
    return targets


def test_job_matches_exact_arithmetic(spark, sample_dir):
    docs = [
        (row["doc_id"], row["source"], len((row["text"] or "").encode().split()))
        for row in raw_rows(sample_dir, "documents")
    ]
    sizes = Counter()
    for _, source, size in docs:
        sizes[source] += size
    targets = exact_targets(sizes)
    mixed = jobs.mix_sources(spark, sample_dir)
    assert_rows(
        mixed.select("doc_id", "size", "source_size", "target"),
        [
            (key, size, sizes[source], float(targets[source]))
            for key, source, size in docs
        ],
    )
    for row in mixed.filter("size > 0").collect():
        assert abs(row.copies - Fraction(targets[row.source], sizes[row.source])) < 1


def test_mixing_shuffles_each_text_once(table, traffic):
    rng = random.Random(0)
    rows = [(doc_id, rng.randbytes(2000).hex(), "web") for doc_id in range(300)]
    with traffic() as metrics:
        mixed = mix_documents(
            table(rows, SOURCE_DOCUMENTS_SCHEMA),
            table([("web", 1)], WEIGHTS_SCHEMA),
            MixConfig(total=2.0),
        )
        assert_rows(mixed, rows * 2)
    assert metrics["shuffled_bytes"] < 1.5 * sum(len(text) for _, text, _ in rows)
