"""SentencePiece encoding and decoding of text columns, without a shuffle."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf

from clicktide.llm import arrays
from clicktide.llm.piece_transducer import PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger slices contain more repeated words, and each distinct word is encoded once per slice.
_SLICE_BYTES = 4 << 20


class Tokenizer:
    """A SentencePiece model that is loaded and compiled on the driver and shipped to executors.

    The path defaults to ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory.
    """

    def __init__(self, model_path: str | None = None):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
        self.transducer = PieceTransducer(path.read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without BOS/EOS. Empty text yields no ids; null stays null."""
        return arrays.make_text_udf(self.transducer.encode, "array<int>", _SLICE_BYTES)(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null stays null; an out-of-vocabulary id raises an error."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            slices = arrays.bounded_slices(lengths, arrays.SLICE_BYTES)
            return pa.concat_arrays(
                [self.transducer.decode(id_lists[rows]) for rows in slices]
            )

        return arrow_udf(decode_batch, "string")(ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

        The round trip fails when the model's normalisation is lossy, e.g. for text containing its
        whitespace marker. All three columns are null for null text. Rows are encoded independently.
        Existing columns with these names are replaced, and all others are preserved.
        """

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self.transducer.encode(texts)
            is_lossless = pc.equal(self.transducer.decode(ids), texts)
            return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "is_same"])

        tokenize_udf = arrays.make_text_udf(
            encode_and_verify, "ids array<int>, is_same boolean", _SLICE_BYTES
        )
        result = tokenize_udf("text")
        return docs.withColumns(
            {
                "token_ids": result["ids"],
                "n_tokens": array_size(result["ids"]).cast("bigint"),
                "round_trip": result["is_same"],
            }
        )
