"""Test the PII tagger against brute force and held-out data, and the rules against reference regexes.

All addresses and numbers in this file are synthetic.
"""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from matricula.llm.crf import SequenceBatch
from matricula.llm.personal_data import find_personal_data, find_rule_spans
from matricula.llm.span_tagger import train_tagger
from matricula.sources.scratch import create_literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
PII_TEMPLATES = [
    ("phone", "(###) ###-####"),
    ("phone", "+## ### #######"),
    ("card", "#### #### #### ####"),
    ("email", "ann.##[at]example.org"),
    ("email", "bo#@example.org"),
    *(
        (None, template)
        for template in ["####", "(###)", "####-##-##", "#.#", "+##", "example.org"]
    ),
]


def generate_labelled_sentences(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for kind, template in rng.choices(PII_TEMPLATES, k=2):
            text += generate_text(rng.getrandbits(30), rng.randint(1, 4)) + " "
            value = re.sub("#", lambda _: str(rng.randrange(10)), template)
            spans += [(kind, len(text), len(text) + len(value))] if kind else []
            text += value + rng.choice([" ", ", ", ".\n"])
        yield text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("short", [(None, 0, 3), ("card", 50, 60), ("card", None, 2)]),
    ]
    examples = create_literal_table(
        spark,
        [*generate_labelled_sentences(1, 400), *edge_cases, *edge_cases],
        EXAMPLE_SCHEMA,
    )
    return train_tagger(examples)


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_digits = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(extract_digits(match)[::-1])
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    emissions = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    best_labels, marginals, transition_counts = (
        [],
        np.zeros_like(emissions),
        np.zeros((3, 3)),
    )
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = list(product(range(3), repeat=end - start))
        emission_scores = [
            sum(emissions[label, start + i] for i, label in enumerate(path))
            for path in paths
        ]
        transition_scores = [
            sum(transitions[transition] for transition in pairwise(path))
            for path in paths
        ]
        weights = np.exp(np.add(emission_scores, transition_scores))
        best_labels += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            for i, label in enumerate(path):
                marginals[label, start + i] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability

    batch = SequenceBatch(lengths)
    packed_emissions = emissions[:, batch.order]
    assert batch.best_labels(packed_emissions, transitions).tolist() == [
        best_labels[i] for i in batch.order
    ]
    actual_marginals, actual_counts = batch.expectations(packed_emissions, transitions)
    assert actual_marginals == pytest.approx(marginals[:, batch.order])
    assert actual_counts == pytest.approx(transition_counts)


def test_tagger_predicts_exact_spans_on_held_out_sentences(tagger):
    texts, expected = zip(*generate_labelled_sentences(2, 500))
    assert (
        sum(predicted == spans for predicted, spans in zip(tagger.tag(texts), expected))
        >= 495
    )


def test_rule_spans_match_reference_regexes():
    fragments = [
        "a",
        "@",
        ".",
        ".b",
        "_",
        "+",
        "-",
        " ",
        "(",
        "é",
        "0",
        "25",
        "256",
        ".1",
        "4111",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(5_000)]
    texts += [
        "a@b.c_d@e.f",
        "0001.2.3.255 1.2.3.256.4",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
    ]
    actual = [find_rule_spans(text) for text in texts]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_tagger_supplements_rules_without_false_positives_on_edge_cases(spark, tagger):
    long_prefix = "la " * 30_000
    cases = {
        1: (
            "😀 call (555) 010-9999, or bo1@example.org.",
            [("phone", 7, 21), ("email", 26, 41)],
        ),
        2: (
            long_prefix + "(555) 010-9999",
            [("phone", len(long_prefix), len(long_prefix) + 14)],
        ),
        3: ("a" * 300_000 + " and 7 more", []),
    }
    rows = [
        (doc_id, text) for doc_id, (text, _) in cases.items()
    ] + make_edge_case_rows()
    actual = find_personal_data(
        with_clashing_columns(documents(spark, rows)), tagger
    ).collect()
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.spans]) for row in actual],
        [(row[0], cases.get(row[0], ("", []))[1]) for row in rows],
    )
    assert all(
        span.by_rule == (span.kind == "email") for row in actual for span in row.spans
    )


def test_empty_input_or_training_data_yields_no_spans(spark, tagger):
    assert find_personal_data(documents(spark, []), tagger).collect() == []
    assert tagger.tag(["", " \n"]) == [[], []]
    assert train_tagger(create_literal_table(spark, [], EXAMPLE_SCHEMA)).tag(
        ["(555) 010-9999"]
    ) == [[]]
