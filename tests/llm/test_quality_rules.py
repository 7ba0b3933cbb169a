"""Tests for quality filtering: metrics against a Python reference, each rule, and rule ordering."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from orderflow.llm.quality_rules import (
    BASE_RULES,
    COUNT_COLUMNS,
    RULES,
    RuleProfile,
    apply_rules,
    profile_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
    words,
)
from tests.support.tables import collect_sorted_rows

# Maps each rule name to a text constructed to fail that rule.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(0, 49),
    "repeated_phrases": " ".join(words(1, 30) * 3),
    "symbols": make_prose(2).replace(" ", "# "),
    "word_length": " ".join(word * 4 for word in words(3, 80)),
    "duplicate_lines": "\nMenu\n".join(make_prose(4).split("\n")),
    "exclamations": make_prose(5).replace(" ", "! "),
    "capitals": make_prose(6).upper(),
    "few_letters": " ".join(
        f"{word} {n + 1000}" for n, word in enumerate(words(7, 40))
    ),
    "bullet_lines": "- " + make_prose(8).replace("\n", "\n- "),
    "ellipsis_lines": make_prose(9).replace(".", "..."),
}


def compute_expected_metrics(text):
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = [*zip(tokens, tokens[1:], tokens[2:])]
    counts = Counter(trigrams)
    n_repeated = len(
        {i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    parts = ["a", "b", "é#", "<", " ", " ", " ", "\n", "\n", "\r", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=2 * n)) for n in range(300)),
    ]
    actual = collect_sorted_rows(
        apply_rules(make_documents_df(spark, texts)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
    )
    assert actual == [
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_its_low_quality_text_and_accepts_prose(spark):
    docs_df = make_documents_df(
        spark,
        [*LOW_QUALITY_TEXTS.values(), *(make_prose(n, 50 + 9 * n) for n in range(40))],
    )
    result_df = apply_rules(docs_df, order=[*BASE_RULES, *RULES])
    assert collect_by_id(result_df, "rejected_by") == [*LOW_QUALITY_TEXTS, *[None] * 40]
    for order in (None, [*RULES, *BASE_RULES][::-1]):
        assert (
            collect_by_id(apply_rules(docs_df, order=order), "kept")
            == [False] * len(LOW_QUALITY_TEXTS) + [True] * 40
        )


def test_later_rules_skip_rejected_documents(spark):
    def require_min_word_count(batch):
        if batch["n_words"].to_numpy().min() < 50:
            raise ValueError("a rejected document got here")
        return np.zeros(len(batch), bool)

    docs_df = make_documents_df(spark, ["short", make_prose(1), None])
    result_df = apply_rules(
        docs_df, {"last": require_min_word_count}, order=[*BASE_RULES, "last"]
    )
    assert collect_by_id(result_df, "kept") == [False, True, False]


def test_cheap_rule_precedes_slightly_more_selective_expensive_rule(spark):
    def expensive_rule(batch):
        deadline = time.thread_time() + 0.2
        while time.thread_time() < deadline:
            pass
        return batch["n_words"].to_numpy() < 60

    rules = {
        "costly": expensive_rule,
        "cheap": lambda batch: batch["n_words"].to_numpy() < 40,
    }
    profile = profile_rules(
        make_documents_df(spark, [make_prose(n, n) for n in range(100)]),
        rules,
        sample_documents=30,
    )
    assert sum(profile.rejections.values()) == 30
    assert profile.best_order() == ["cheap", "costly"]


def test_best_order_counts_only_marginal_rejections():
    rejections = {
        frozenset("ab"): 50,
        frozenset("a"): 1,
        frozenset("c"): 10,
        frozenset(): 39,
    }
    assert RuleProfile({"a": 1.0, "b": 1.0, "c": 2.0}, rejections).best_order() == [
        "a",
        "c",
        "b",
    ]


def test_apply_rules_rejects_incomplete_order(spark):
    with pytest.raises(ValueError, match="each of"):
        apply_rules(make_documents_df(spark, ["a"]), order=["symbols"])
