"""Small synthetic corpora for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import LONG, TEXT, record
from headway.sources.workspace import create_small_dataframe

DOCUMENT = record(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)

SYLLABLES = {
    "de": "sch ung keit ein ver lich ö ü ach tz".split(),
    "en": "th ing wh ed ly ea sh and of ow".split(),
    "es": "ción ado ñ ll rr os que í ez ja".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row serial id key suspect digest length prefix size rank weight copies identity turn score result sketch label "
    "group node kept keep_id component_id piece ids offset kind value start end findings owner toxic count email hex"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows with nulls in each column, blank and very long texts, unusual characters, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "123 ... 456",
        "thing",
        "Thing",
        "😀 É\u00a0x\x0bthe\x1cend\x00",
        generate_text(-1, 60_000),
    ]
    rows = [(first_id + i, text, "en", "odd") for i, text in enumerate(texts)]
    rows += [(first_id + 20, generate_text(-20_001, 40), "en", "odd")] * 3 + [
        (first_id + 20, generate_text(-20_002, 40), "en", "odd")
    ]
    return rows + [
        (None, generate_text(-20_003, 30), None, None),
        (None, generate_text(-20_004, 30), "en", None),
        (None,) * 4,
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, lang, source) rows, adding conflicting extra columns."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, padded_rows, DOCUMENT).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def components(num_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    component_by_node = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def least_id(ids) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
