"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

A profiling job times every rule on a sample and records what it rejects. The rules are then ordered
by rejections per second, and each runs only on documents that passed all earlier rules. The order
affects cost but never which documents are kept. Only the sample's results are shuffled.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import (
    bounded_sample,
    map_text_slices,
    iter_text_slices,
    make_struct_array,
    sanitized_text,
    with_struct_fields,
)
from orderflow.llm.words import Words, distinct

SAMPLE_DOCUMENTS = 2000
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# A rule takes a batch with `text` and the `COUNT_COLUMNS` and returns a mask of rows to reject.
Rule = Callable[[pa.RecordBatch], np.ndarray]


def _nonblank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the index of each line's source text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    return (
        lines.filter(has_word),
        pc.list_parent_indices(line_lists).filter(has_word).to_numpy(),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, doc_idx = _nonblank_lines(texts)
    deduped_doc_idx = (
        distinct((doc_idx << 32) + lines.dictionary_encode().indices.to_numpy()) >> 32
    )
    return np.bincount(doc_idx, minlength=len(texts)) - np.bincount(
        deduped_doc_idx, minlength=len(texts)
    )


def _count_characters(texts: pa.Array, ascii_characters: str) -> np.ndarray:
    target_bytes = ascii_characters.encode("ascii")
    encoded = texts.cast(pa.binary()).to_pylist()
    return np.array(
        [len(text) - len(text.translate(None, target_bytes)) for text in encoded],
        np.int64,
    )


def _with_counts(texts: pa.Array) -> pa.RecordBatch:
    words = Words.of(texts)
    counts = [
        words.lengths,
        words.sums(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
        _count_characters(texts, SYMBOLS),
        _count_duplicate_lines(texts),
        words.sums(words.in_repeated_window(3)),
    ]
    return pa.record_batch([texts, *counts], ["text", *COUNT_COLUMNS])


def _rate_per_word(docs: pa.RecordBatch, counts: pa.Array | np.ndarray) -> np.ndarray:
    return np.asarray(counts) / np.maximum(docs["n_words"].to_numpy(), 1)


def _matching_word_fraction(docs: pa.RecordBatch, pattern: str) -> np.ndarray:
    words = Words.of(docs["text"])
    matches = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
        zero_copy_only=False
    )
    return _rate_per_word(docs, words.sums(matches[words.codes]))


def _matching_line_fraction(docs: pa.RecordBatch, pattern: str) -> np.ndarray:
    lines, doc_idx = _nonblank_lines(docs["text"])
    matches = pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    line_counts = np.bincount(doc_idx, minlength=len(docs))
    return np.bincount(doc_idx[matches], minlength=len(docs)) / np.maximum(
        line_counts, 1
    )


def _has_many_duplicate_lines(docs: pa.RecordBatch) -> np.ndarray:
    line_counts = np.bincount(_nonblank_lines(docs["text"])[1], minlength=len(docs))
    return docs["n_dup_lines"].to_numpy() > np.maximum(0.3 * line_counts, 2)


def _has_abnormal_word_length(docs: pa.RecordBatch) -> np.ndarray:
    mean_length = _rate_per_word(docs, docs["word_chars"])
    return (mean_length < 3) | (mean_length > 12)


BASE_RULES: dict[str, Rule] = {
    "too_short": lambda docs: docs["n_words"].to_numpy() < 50,
    "repeated_phrases": lambda docs: _rate_per_word(docs, docs["n_repeat_words"]) > 0.5,
}

# Based on the filters in Rae et al., "Scaling Language Models", 2021, minus the English word list.
RULES: dict[str, Rule] = {
    "symbols": lambda docs: _rate_per_word(docs, docs["n_symbols"]) > 0.1,
    "word_length": _has_abnormal_word_length,
    "duplicate_lines": _has_many_duplicate_lines,
    "exclamations": lambda docs: _rate_per_word(
        docs, _count_characters(docs["text"], "!")
    )
    > 0.3,
    "capitals": lambda docs: _matching_word_fraction(docs, r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")
    > 0.5,
    "few_letters": lambda docs: _matching_word_fraction(docs, r"\pL") < 0.8,
    "bullet_lines": lambda docs: _matching_line_fraction(docs, r"^\s*[-*•] ") > 0.9,
    "ellipsis_lines": lambda docs: _matching_line_fraction(docs, r"(\.\.\.|…)\s*$")
    > 0.3,
}


@dataclass(frozen=True)
class RuleProfile:
    """CPU time per rule on a sample, and document counts per combination of failed rules."""

    seconds: dict[str, float]
    rejections: dict[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rules greedily by rejections per second on the documents not yet rejected."""
        order, remaining = [], self.rejections

        def score_rule(rule: str) -> tuple[float, float]:
            rejected = sum(
                count for failed, count in remaining.items() if rule in failed
            )
            return rejected / max(self.seconds[rule], 1e-9), -self.seconds[rule]

        while candidates := [rule for rule in self.seconds if rule not in order]:
            order.append(max(candidates, key=score_rule))
            remaining = {
                failed: n for failed, n in remaining.items() if order[-1] not in failed
            }
        return order


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_documents: int = SAMPLE_DOCUMENTS
) -> RuleProfile:
    """Profile every rule on the same `sample_documents` documents, or on all if there are fewer."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sample in (
            _with_counts(part)
            for batch in batches
            for part in iter_text_slices(batch["text"])
        ):
            failed = [[] for _ in range(len(sample))]
            seconds = []
            for name, rule in rules.items():
                start_time = time.thread_time()
                rejected = rule(sample)
                seconds.append((time.thread_time() - start_time) / len(sample))
                for row in np.flatnonzero(rejected):
                    failed[row].append(name)
            failed = pa.array(failed, pa.list_(pa.string()))
            yield pa.record_batch(
                {"failed": failed, "seconds": [seconds] * len(sample)}
            )

    stats = (
        bounded_sample(docs, sample_documents)
        .select(sanitized_text().alias("text"))
        .mapInArrow(profile_batches, "failed array<string>, seconds array<double>")
        .groupBy("failed")
        .agg(
            F.count("*"),
            F.array(*[F.sum(F.col("seconds")[i]) for i in range(len(rules))]),
        )
        .collect()
    )
    return RuleProfile(
        {
            name: sum(seconds[i] for _, _, seconds in stats)
            for i, name in enumerate(rules)
        },
        {frozenset(failed): count for failed, count, _ in stats},
    )


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `base_failed`, `kept` and `rejected_by` (the first failed rule).

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols`
    counts `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words in any word trigram that occurs more than once in the text.

    `kept` is true if the document passes both `BASE_RULES` and `rules`. Only `rejected_by` depends
    on the profiled order; pass an `order` listing all rules to make it deterministic. Null or empty
    text counts as too short. Each row is evaluated in full and independently, including duplicates.
    Other columns pass through unless their names collide with the added columns.
    """
    rules = {**rules, **BASE_RULES}
    order = list(order or profile_rules(docs, rules, sample_documents).best_order())
    if sorted(order) != sorted(rules):
        raise ValueError(f"the order must name each of {sorted(rules)} once")

    def run_cascade(texts: pa.Array) -> pa.Array:
        batch = _with_counts(texts)
        rejected_by = np.full(len(texts), None)
        remaining = batch
        row_indices = np.arange(len(texts))
        for name in order:
            if len(remaining) and (rejected := rules[name](remaining)).any():
                rejected_by[row_indices[rejected]] = name
                remaining = remaining.filter(~rejected)
                row_indices = row_indices[~rejected]
        rejected_by = pa.array(rejected_by, pa.string())
        return make_struct_array(
            **{name: batch[name] for name in COUNT_COLUMNS},
            base_failed=np.any([rule(batch) for rule in BASE_RULES.values()], axis=0),
            kept=rejected_by.is_null(),
            rejected_by=rejected_by,
        )

    count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    output_schema = (
        f"{count_fields}, base_failed boolean, kept boolean, rejected_by string"
    )
    return with_struct_fields(docs, map_text_slices(run_cascade, output_schema))
