from collections import Counter

import corpus_pipeline
from clicktide import storage
from clicktide.llm.queries import DOCUMENTS
from clicktide.llm.secret_scan import MASK
from tests.helpers import write_table
from tests.llm import samples
from tests.llm.samples import replace_words, junk, generate_text

# Fake credential used only for testing.
PASSWORD = "password=madeup12345"


def write_corpus(data_dir, rows, labels):
    write_table(data_dir / "documents.parquet", rows, DOCUMENTS.schema)
    write_table(data_dir / "labels.parquet", labels, samples.LABELS_SCHEMA)
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [f"{generate_text(0, 400)}{PASSWORD}", generate_text(1, 30_000)]
    clean_texts += [generate_text(n, 9 * n) for n in range(5, 43)]
    duplicate_texts = [clean_texts[20], replace_words(clean_texts[21], 1, 1)]
    texts = [
        *clean_texts,
        *duplicate_texts,
        *map(junk, range(12)),
        *samples.EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 42)) for n in range(0, 54, 2)]
    data_dir = write_corpus(tmp_path, [*rows, rows[5], (None, *rows[6][1:])], labels)

    docs = samples.with_clashing_columns(
        DOCUMENTS.read(spark, data_dir), "kept", "size", "shard"
    )
    input_columns = set(docs.columns)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert set(docs.columns) == input_columns
        docs = storage.materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())

    filtered, deduplicated, redacted, mixed, tokenized = stage_outputs
    assert sorted(row.doc_id for row in filtered) == list(range(42))
    assert sorted(row.doc_id for row in deduplicated) == list(range(40))
    expected = {n: text.replace(PASSWORD, MASK) for n, text in enumerate(clean_texts)}
    assert {row.doc_id: row.text for row in redacted} == expected
    assert all(
        row.n_chars == len(row.text) and row.text == expected[row.doc_id]
        for row in mixed
    )
    assert {(row.kept, row.size, row.shard) for row in mixed} == {("extra",) * 3}
    sample_counts = Counter(row.doc_id for row in mixed)
    assert max(sample_counts.values()) == 3
    assert Counter(row.doc_id for row in tokenized if row.round_trip) == sample_counts


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert "token_ids" in result_df.columns and result_df.isEmpty()
