"""Format-preserving PII pseudonymization using only built-in Spark functions, with no shuffle.

Each value that passes validation is encoded as a few bounded integers (see `personal_formats`).
A keyed Feistel network permutes them within their bounds, and the result is written back in the
original format. Pseudonyms therefore preserve length and validity, are consistent across
documents, and never collide for distinct values.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import let, sanitized_text, with_struct_fields
from orderflow.llm.personal_formats import FORMATS, PiiFormat, interleave

FEISTEL_ROUNDS = 10

# Every PII format contains one of these characters, while most texts contain none.
_PII_PREFILTER_PATTERN = "[0-9@]"


def feistel(
    numbers: Column, radixes: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed permutation over the arrays of longs with `0 <= numbers[i] < radixes[i]`.

    The two halves are the even and odd indices. Each round adds offsets to one half, modulo its
    radixes. The offsets derive from a SHA-256 of the key, the round number and the other half.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        def shift_half(digest: Column) -> Column:
            def shift_element(number: Column, index: Column) -> Column:
                offset = F.pmod(F.xxhash64(digest, index), radixes[index])
                shifted = F.pmod(
                    number - offset if inverse else number + offset, radixes[index]
                )
                return F.when(index % 2 == round_num % 2, shifted).otherwise(number)

            return F.transform(state, shift_element)

        fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2)
        parts = F.concat(F.array(round_num.cast("long")), radixes, fixed_half).cast(
            "array<string>"
        )
        return let(F.sha2(F.concat_ws(",", key, parts, key), 256), shift_half)

    rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
    return F.aggregate(F.reverse(rounds) if inverse else rounds, numbers, apply_round)


def _dispatch_by_kind(
    kind: Column,
    formats: Sequence[PiiFormat],
    build_expr: Callable[[PiiFormat], Column],
) -> Column:
    return reduce(
        lambda cases, fmt: cases.when(kind == fmt.kind, build_expr(fmt)),
        formats[1:],
        F.when(kind == formats[0].kind, build_expr(formats[0])),
    )


def _pseudonymize_match(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a match's `kind` and new `value`. Invalid matches are unchanged, with a null kind."""

    def build_replacement(kind: Column) -> Column:
        def permute(cipher_input: Column) -> Column:
            tweaked_key = F.concat_ws(",", F.lit(key), cipher_input["tweak"])
            return feistel(
                cipher_input["numbers"], cipher_input["radixes"], tweaked_key, inverse
            )

        def write(numbers: Column) -> Column:
            return _dispatch_by_kind(
                kind, formats, lambda fmt: fmt.write(value, numbers)
            )

        pseudonym = let(
            let(_dispatch_by_kind(kind, formats, lambda fmt: fmt.read(value)), permute),
            write,
        )
        new_value = F.when(kind.isNull(), value).otherwise(pseudonym)
        return F.struct(kind.alias("kind"), new_value.alias("value"))

    kinds = [
        F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), fmt.kind)
        )
        for fmt in formats
    ]
    return let(F.coalesce(*kinds), build_replacement)


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize PII in `text` and add `replaced`, listing the kind of each value in order.

    All other content is unchanged, including numbers that fail validation, and text length is
    preserved. Pass `inverse` with the same `secret` to restore the original values. Null text
    stays null. Each row is processed in full and independently, including duplicates. Other
    columns pass through, except that an existing `replaced` column is overwritten.

    A digest of the secret appears in the query plan, so event logs are as sensitive as the secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(f"pseudonyms|{secret}".encode()).hexdigest()
    pattern = f"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})"

    def rewrite(replacements: Column) -> Column:
        text = interleave(F.split(sanitized_text(), pattern), replacements["value"])
        return F.struct(
            text.alias("text"), F.array_compact(replacements["kind"]).alias("replaced")
        )

    matches = F.regexp_extract_all(sanitized_text(), F.lit(pattern), 0)
    replacements = F.transform(
        matches, lambda value: _pseudonymize_match(value, formats, key, inverse)
    )
    unchanged = F.struct(
        F.col("text").cast("string").alias("text"), F.array().alias("replaced")
    )
    result = F.when(
        sanitized_text().rlike(_PII_PREFILTER_PATTERN), let(replacements, rewrite)
    ).otherwise(unchanged)
    return with_struct_fields(docs, result)


def derive_corpus_secret(docs: DataFrame) -> str:
    """Derive a secret by summing all text digests, so computing it requires the full corpus.

    This makes runs reproducible without a stored key, but the secret changes with the corpus and
    is no harder to guess than all of the corpus's PII combined. Prefer supplying your own secret.
    """
    digests = docs.select(F.sha2(sanitized_text(), 256).alias("digest"))
    parts = [
        F.conv(F.substring("digest", start, 16), 16, 10) for start in range(1, 64, 16)
    ]
    return ",".join(
        map(str, digests.agg(*[F.sum(p.cast("decimal(38)")) for p in parts]).first())
    )
