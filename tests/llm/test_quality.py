"""Tests for text statistics, robust covariance estimation and quality filtering."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matricula.llm.quality import filter_quality, evaluate_quality
from matricula.llm.robust_covariance import fit_robust_covariance
from matricula.llm.text import text_or_empty
from matricula.llm.text_statistics import text_statistics
from matricula.sources.scratch import IterationCheckpointer, create_literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)

# Transformations that turn a list of synthetic words into low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}###" for word in words),
    " | ".join,
    lambda words: " ".join(f"{word} {word} {word}" for word in words),
]


def reference_quality_row(doc_id, text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    statistics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *statistics, fails_rules, not fails_rules


def test_small_corpus_uses_only_fixed_rules(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(["a ", "b\n", "#é "], k=5 * n))) for n in range(20)]
    rows += [
        (30, generate_text(1, 9)),
        (31, generate_text(1, 10)),
        (34, "go " * 50_000),
        *make_edge_case_rows(),
    ]
    rows += [(n, f"a b c d e {generate_text(n, n)} a b c d e") for n in (39, 40)]
    result_df = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        result_df, [(*reference_quality_row(*row[:2]), None) for row in rows]
    )


def test_robust_covariance_tolerates_one_third_outliers_and_matches_numpy(spark):
    rng, noise = np.random.default_rng(1), [0.01] * 3
    mixing_matrix = np.array([[1, 0.8, 0], [0, 0.6, 0.3], [0, 0, 0.5]])
    groups = {
        name: np.vstack(
            [rng.normal(size=(2_000, 3)) @ mixing_matrix, rng.normal(9, 1, (1_000, 3))]
        )
        + shift
        for name, shift in [("a", 0), ("b", 5)]
    }
    rows = [(name, list(v)) for name, vectors in groups.items() for v in vectors]
    vectors_df = create_literal_table(
        spark, [*rows, ("few", [0.0] * 3)], "group string, vector array<double>"
    )
    estimates = fit_robust_covariance(vectors_df, noise, tolerance=0.001).collect()
    assert sorted(estimate.group for estimate in estimates) == ["a", "b"]
    for estimate in estimates:
        vectors, precision = groups[estimate.group], np.reshape(
            estimate.precision, (3, 3)
        )
        offsets = vectors - estimate.centre
        inliers = vectors[
            np.argsort(((offsets @ precision) * offsets).sum(axis=1))[:1_800]
        ]
        assert estimate.centre == pytest.approx(vectors[:2_000].mean(axis=0), abs=0.06)
        assert np.linalg.inv(precision) == pytest.approx(np.cov(inliers.T), abs=0.03)
        assert estimate.log_determinant == pytest.approx(
            -np.log(np.linalg.det(precision))
        )


def test_filter_drops_corrupted_text_and_keeps_prose_of_any_length(spark):
    rng = random.Random(2)
    lang_source_pairs = (
        [("en", "web")] * 8 + [(None, None)] * 8 + [("en", "rare"), ("rare", "web")]
    )
    lengths = [10, 14, 30, 100, 300, 3_000]
    clean_rows = [
        (n, generate_text(n, rng.choice(lengths)), *rng.choice(lang_source_pairs))
        for n in range(300)
    ]
    corrupted_rows = [
        (
            1_000 + n,
            TEXT_CORRUPTIONS[n % 4](generate_text(n, 80).split()),
            *rng.choice(lang_source_pairs),
        )
        for n in range(60)
    ]
    duplicates = [(2_000 + n, *corrupted_rows[0][1:]) for n in range(400)]
    # Tabular text is not an outlier in a source that contains only tables.
    tabular_rows = [
        (3_000 + n, TEXT_CORRUPTIONS[2](generate_text(n, 80).split()), "en", "tables")
        for n in range(55)
    ]
    valid_edge_cases = [
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 10
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *clean_rows,
                *corrupted_rows,
                *duplicates,
                *tabular_rows,
                *make_edge_case_rows(),
            ],
        )
    )
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select(docs_df.columns[:4]),
        [*clean_rows, *tabular_rows, *valid_edge_cases],
    )


def test_distances_are_independent_of_partitioning(spark):
    docs_df = documents(spark, [(n, generate_text(n, 60)) for n in range(120)])
    assert_same_rows(
        evaluate_quality(docs_df),
        evaluate_quality(docs_df.repartition(7)).collect(),
        tolerance=0,
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


@pytest.fixture
def few_steps(monkeypatch):
    """Fail any fit that exceeds 20 iterations so that non-convergence cannot hang the test."""
    remaining_iterations = iter(range(20, -2, -1))
    original_store = IterationCheckpointer.store

    def store_with_iteration_limit(checkpointer, df):
        assert next(remaining_iterations) >= 0, "the fit does not end"
        return original_store(checkpointer, df)

    monkeypatch.setattr(IterationCheckpointer, "store", store_with_iteration_limit)


def test_fit_terminates_when_two_groups_oscillate_out_of_phase(spark, few_steps):
    # Each group oscillates between these two log-determinants.
    log_det_cycles = {109: (11.7667, 11.8955), 555: (12.1375, 12.2229)}
    rows = [
        (seed, list(map(float, vector)))
        for seed in log_det_cycles
        for vector in np.random.default_rng(seed).integers(0, 100, (40, 2))
    ]
    vectors_df = create_literal_table(spark, rows, "group int, vector array<double>")
    estimates = fit_robust_covariance(vectors_df, [0.1, 0.1], min_vectors=40).collect()
    assert sorted(estimate.group for estimate in estimates) == list(log_det_cycles)
    for estimate in estimates:
        assert round(estimate.log_determinant, 4) in log_det_cycles[estimate.group]


def test_evaluates_sources_with_oscillating_estimates(spark, few_steps):
    def make_text(n_capitals, n_periods):
        # Synthetic text: 20 distinct words with the given numbers of capitals and periods.
        chars = ("A" * n_capitals + "." * n_periods).ljust(200, "x")
        return " ".join(f"{chars[10 * i : 10 * i + 10]}{i:02d}" for i in range(20))

    rows = [
        (10_000 * seed + n, make_text(*divmod(n, 100)), "en", f"source {seed}")
        for seed in (722, 2208)
        for n in random.Random(seed).sample(range(10_000), 50)
    ]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert_same_rows(
        [result[:7] for result in results],
        [reference_quality_row(*row[:2])[:7] for row in rows],
    )
    assert all(result.kept == (result.distance <= 5.5) for result in results)


def test_text_statistics_match_python_reference(spark):
    def reference_statistics(doc_id, text):
        words = split_words(text)
        categories = [unicodedata.category(char) for char in text or ""]
        return (
            *reference_quality_row(doc_id, text)[:6],
            sum(bool(split_words(line)) for line in (text or "").split("\n")),
            categories.count("Lu"),
            sum(category[0] in "PS" for category in categories),
            sum(words[i] == words[i - 1] for i in range(1, len(words))),
        )

    # Synthetic text: random combinations of a few words and every kind of whitespace.
    rng = random.Random(3)
    separators = [*" " * 8, *"\t\n\x0b\x0c\r", "  ", "\r\n", "\n \n"]
    fragments = [word + sep for word in ("a", "É#", "b\xa0😀.") for sep in separators]
    rows = [(n, "".join(rng.choices(fragments, k=n // 3))) for n in range(300)]
    rows += [(300 + n, " go" * n) for n in range(12)] + make_edge_case_rows()
    result_df = text_statistics(
        documents(spark, rows), text_or_empty(), F.col("doc_id")
    )
    columns = """doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals
    n_punctuation n_stutters""".split()
    assert_same_rows(
        result_df.select(columns), [reference_statistics(*row[:2]) for row in rows]
    )


def test_fit_codegen_stays_below_jit_method_size_limit(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.enabled": "false"})
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    method_bytes = []
    original_store = IterationCheckpointer.store

    def record_method_sizes_and_store(checkpointer, df):
        stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
        method_bytes.extend(
            stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
        )
        return original_store(checkpointer, df)

    monkeypatch.setattr(IterationCheckpointer, "store", record_method_sizes_and_store)
    evaluate_quality(documents(spark, [(n, generate_text(n, 60)) for n in range(60)]))
    assert 0 < min(method_bytes) and max(method_bytes) < 8_000
