"""Small test corpora. All texts are synthetic."""

import random

SYLLABLES = [
    "an",
    "ble",
    "ción",
    "der",
    "é",
    "ing",
    "ka",
    "lo",
    "mi",
    "ñu",
    "or",
    "th",
    "über",
]

# Output and intermediate column names used by the operators, plus names that require quoting.
COLLIDING_COLUMNS = [
    *(
        "ids decoded piece start length offset sequence_id hash chunk recipe keep_id kept".split()
    ),
    *(
        "score predicted good features secrets n_words rejected_by replaced node digest".split()
    ),
    *(
        "component signature doc lines removed removed_lines key row rows count _key _value".split()
    ),
    "a.b",
    "back`tick",
]


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed, count=80, words_per_line=12):
    """Generate `count` words as sentences of `words_per_line` words, one sentence per line."""
    word_list = words(seed, count)
    lines = (
        " ".join(word_list[start : start + words_per_line])
        for start in range(0, count, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def edited(text, seed, edit_rate):
    """Return `text` with each word replaced by a random token with probability `edit_rate`."""
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.getrandbits(40):x}" if rng.random() < edit_rate else word
        for word in text.split()
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "two words",
    "Two  WORDS\n",
    "\n\nline\r\nline\n\n",
    "ÉCOLE école İstanbul ΟΔΟΣ é ǅ ﬁ 汉字かな 🙂👍🏽 \x00 \x1c\x85\xa0 　 ½²",
    "la " * 400,
    "z" * 3000,
    make_prose("long", 30_000),
]


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts (assigned IDs from 0) or `(doc_id, text)` pairs."""
    rows = [
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def collect_by_id(df, column):
    """Collect the values of `column` ordered by `doc_id`, which must be unique."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row["doc_id"])]
