"""Token counts of whole texts, without keeping the ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threatlens.llm.encoding import byte_batches, shared_encoder
from threatlens.llm.frames import add_columns


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """`docs` with n_bytes (UTF-8) and n_tokens of the column `text`.

    `tokenizer` is the path of a file of the tokenizers library (.json) or of sentencepiece
    (.model), there on every machine. No begin, end or other special tokens are added;
    special strings inside texts count as the library's default has it. Null counts as
    empty: 0 bytes, 0 tokens. Input columns named n_bytes or n_tokens are replaced.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
        lengths = _sentencepiece_lengths(tokenizer) if tokenizer.endswith(".model") else _piece_lengths(tokenizer)
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "")
            counts: list[int] = []
            for part in byte_batches(texts.to_pylist(), 4 << 20):
                counts += lengths(part)
            yield batch, [pc.binary_length(texts), counts]

    return add_columns(docs, "n_bytes long, n_tokens long", count)


def _piece_lengths(path: str):
    encoder = shared_encoder(path, len)
    return lambda texts: [sum(values) for values in encoder.encode(texts)]


def _sentencepiece_lengths(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
