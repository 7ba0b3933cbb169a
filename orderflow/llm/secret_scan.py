"""Detect credentials using regex patterns and a token-efficiency heuristic for unknown formats.

A BPE tokenizer encodes natural text as long tokens but splits random strings into tokens of one or
two characters. Digests and identifiers can tokenize just as poorly, so an allowlist excludes them
before the heuristic is applied. The scan requires no shuffle.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.bpe import resolve_tokenizer_path
from orderflow.llm.frames import BroadcastValue, map_text_slices, with_struct_fields

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
MIN_RANDOM_CHARS = 16
MAX_CHARS_PER_TOKEN = 2.0
MAX_WORD_LETTERS = 20

# Maps each secret kind to (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

# Pre-tokenization regex for the default vocabulary, applied before the BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer single-case runs are not allowlisted as words and go through the token-efficiency check.
_LOWER, _UPPER = (f"[{letters}]{{1,{MAX_WORD_LETTERS}}}+" for letters in ("a-z", "A-Z"))

# Known false positives: formats that look random but are not secrets.
_ALLOWLIST_PATTERNS = {
    "hex digest": r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|(?:[0-9a-f]{32}){2,4}))",
    "labelled digest": r"(?i:md5|sha-?(?:1|224|256|384|512))[-_].+",
    "uuid": r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ulid": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number or timestamp": r"[A-Z]{0,2}[0-9T+/_-]+Z?",
    "camel case": (
        rf"(?:{_LOWER})?+(?:[A-Z]{{1,5}}+(?=[a-z]{{2}}){_LOWER}[0-9]{{0,4}}+)++[A-Z]{{0,5}}"
    ),
    "words or path": rf"[+/_-]*+(?:(?>[A-Z]?{_LOWER}|{_UPPER})?+[0-9]*+(?:[+/_-]++|=*+\Z))++",
}
_ALLOWLIST_REGEX = re.compile("|".join(_ALLOWLIST_PATTERNS.values()))

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class _Scanner:
    rank_file: bytes
    min_random_chars: int
    max_chars_per_token: float

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "scan",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _patterns(self) -> dict[str, tuple[str, int, int]]:
        return {
            **PATTERNS,
            RANDOM: (f"[A-Za-z0-9+/_-]{{{self.min_random_chars},}}=?=?", 0, 0),
        }

    def _is_random(self, candidate: str) -> bool:
        if _ALLOWLIST_REGEX.fullmatch(candidate):
            return False
        num_tokens = len(self._encoding.encode_ordinary(candidate))
        return len(candidate) < self.max_chars_per_token * num_tokens

    def _find(self, kind: str, text: str) -> Iterator[tuple[str, int, int]]:
        pattern, group, min_length = self._patterns[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length and (
                kind != RANDOM or self._is_random(match[0])
            ):
                yield kind, *match.span()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans in each text, prefiltering texts with Arrow's regex engine."""
        spans = [[] for _ in range(len(texts))]
        for kind, (pattern, _, _) in self._patterns.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                spans[row].extend(self._find(kind, texts[row].as_py()))
        return pa.array(
            [list(_sort_and_filter_spans(row_spans)) for row_spans in spans],
            pa.list_(_SPAN_TYPE),
        )


def _sort_and_filter_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    """Stable-sort spans by start and drop `random` spans already covered by a pattern match."""
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def find_secrets(
    docs: DataFrame,
    ranks: str = DEFAULT_RANKS,
    min_random_chars: int = MIN_RANDOM_CHARS,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) spans, ordered by start, then by `KINDS`.

    Offsets are zero-based, end-exclusive code point positions that cover the whole match. Each kind
    in `PATTERNS` is searched independently for leftmost, non-overlapping matches. A `random` span
    is a run of at least `min_random_chars` key characters that is not allowlisted, is not contained
    in another span, and averages fewer than `max_chars_per_token` characters per token when encoded
    with the tiktoken file `ranks`.

    Null or empty texts produce no spans. Every row is scanned in full and independently, including
    duplicates. An existing `secrets` column is overwritten; all other columns are preserved.
    """
    scanner = _Scanner(
        resolve_tokenizer_path(ranks).read_bytes(),
        min_random_chars,
        max_chars_per_token,
    )
    scanner_bc = BroadcastValue(docs, scanner)
    return_type = "array<struct<kind: string, start: long, end: long>>"
    spans = map_text_slices(
        lambda texts: scanner_bc.value.scan(texts), return_type, slice_bytes=4 << 20
    )
    return with_struct_fields(docs, F.struct(spans.alias("secrets")))
