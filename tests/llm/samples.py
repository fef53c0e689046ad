"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from clicktide.llm.words import WORD_PATTERN
from clicktide.sources.literals import create_dataframe

TEXTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "é ß 😀 中\x00\x1c",
    "\n\n a \n a \n",
]

_SYLLABLES = ["ka", "lo", "mi", "tre", "su", "né", "pa", "or", "wen", "di", "ul", "shi"]


def extract_words(text):
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed, num_words):
    """Generate ``num_words`` random words, split into sentences and lines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


def replace_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def junk(seed):
    words = extract_words(generate_text(seed, 60 + seed % 100))
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def corpus(spark, texts):
    return create_dataframe(spark, list(enumerate(texts)), TEXTS_SCHEMA)


def with_clashing_columns(df, *column_names):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}
