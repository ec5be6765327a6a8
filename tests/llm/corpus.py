"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["th", "ing", "ou", "wh", "ed", "ly", "sh", "on"],
    "bb": ["sch", "ung", "ei", "tz", "kei", "ü", "pf", "en"],
    "cc": ["ció", "ll", "ñe", "rr", "ue", "ado", "ja", "os"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12 345 ...",
    "nul\x00inside and\xa0no-break spaces　 here\x85",
    "ÄÖÜ İstanbul ﬁne 日本語のテキスト 🙂🙂 \U0010ffff",
    "  leading,   inner and trailing  \n\n  spaces.  ",
    "<s>marks</s> <unk> <0x41> ▁like▁▁pieces <|endoftext|> it's, they'll",
    "x" * 30_000,
    " " * 3_000 + "again " * 20_000,
]

# Column names that operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    """score size count label row guess component component_id set_id ids shard position
    evidence quality keep host block item_id row_key text_key labels""".split()
)


def generate_text(seed, n_words=60, lang="aa"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"edit{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def documents(spark, texts, ids=None, **columns):
    """Build a documents DataFrame, with IDs starting at 0 by default.

    Includes extra columns whose names collide with operator columns or require quoting.
    """
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        **{
            name: pa.array(["own"] * len(texts), pa.string())
            for name in [*CONFLICTING_COLUMNS, "a.b c"]
        },
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def split_ascii_words(text):
    """Split text on ASCII whitespace into byte strings, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
