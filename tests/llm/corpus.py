"""Small synthetic test corpora that include edge-case rows."""

import random

from hypothesis import HealthCheck, settings

from tests.support import make_df

deterministic_settings = settings(
    max_examples=300,
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)

# User column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id_hash",
    "text_hash",
    "data",
    "start",
    "length",
    "fingerprint",
    "key",
    "slice",
    "_lane",
    "a.b c",
)

SYLLABLES = {
    "north": "th er on an re he in ed nd ing ly wh".split(),
    "south": "ción mente ar os que ñ ue rr ez ja ado í".split(),
    "east": "sch ung keit ei ch ß ü ver ge lich tz pf".split(),
    "west": "ко ни ст ов ра ен то ли ще жи ы ю".split(),
}


def generate_text(seed, num_words, language="north"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(long_text_words=30_000):
    """Return (doc_id, text) rows with nulls, empty and very long texts, duplicates, and reused, negative and extreme IDs."""
    duplicate_text = generate_text("twice", 120)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (None, generate_text("unnamed", 90)),
        (None, None),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (-5, generate_text("reused", 80)),
        (-5, generate_text("reused again", 80, "south")),
        (2**63 - 1, "İß😀 \x00 ÉCOLE 　 漢字かな <|endoftext|>  it's\n\n 12,5"),
        (-(2**63), generate_text("long", long_text_words, "east")),
    ]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows, adding ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(("doc_id", "text", "lang"), row, strict=False)) for row in rows]
    return _with_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string", records), partitions
    )


def pages(spark, rows, partitions=3):
    """Build a pages DataFrame from (page_id, url, html) rows, adding ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(("page_id", "url", "html"), row, strict=True)) for row in rows]
    return _with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", records), partitions
    )


def _with_conflicting_columns(df, partitions):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).coalesce(partitions)


def assert_rows_kept(result_df, docs_df, expected):
    """Assert that ``result_df`` preserves the columns of ``docs_df`` and has exactly the expected (doc_id, text) rows."""
    rows = result_df.collect()
    assert result_df.columns == docs_df.columns and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
