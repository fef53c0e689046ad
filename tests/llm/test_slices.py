"""Tests that per-text results do not depend on how an Arrow batch is sliced."""

from functools import partial

import pyarrow as pa
import pytest

from clicktide.llm import arrays, secret_scan
from clicktide.llm.minhash import ShingleSimilarity
from clicktide.llm.text_statistics import count_statistics
from clicktide.llm.tokenization import Tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

# These passwords are fake test data.
TEXTS = [
    text
    for i, edge_case in enumerate(EDGE_CASE_TEXTS * 3)
    for text in (f"{generate_text(i, 5 * i)} password=madeup123{i}", edge_case)
]

FUNCTIONS = {
    "sketches": lambda: ShingleSimilarity().sketch,
    "statistics": lambda: count_statistics,
    "findings": lambda: partial(secret_scan._scan_batch, reach=200),
    "redactions": lambda: partial(secret_scan._redact_batch, reach=200, mask="*"),
    "pieces": lambda: Tokenizer().transducer.encode,
}


@pytest.mark.parametrize("make", FUNCTIONS.values(), ids=FUNCTIONS)
def test_sliced_results_match_full_batch(make):
    batch_fn, texts = make(), pa.array(TEXTS)
    for max_bytes in (1, 700):
        sliced = arrays.apply_in_slices(batch_fn, texts, max_bytes)
        assert sliced.to_pylist() == batch_fn(texts).to_pylist()
