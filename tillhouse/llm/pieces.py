"""SentencePiece encoding and decoding of documents.

Token ids are stored in the format training jobs read: one binary value per document, containing
little-endian unsigned 32-bit integers (`numpy.frombuffer(ids, "<u4")`). No shuffle is needed. The
model file is read once and broadcast, and each Python worker reuses its lookup tables across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.piece_model import ID_TYPE, PieceModel
from tillhouse.llm.tasks import prepare_workers, readable
from tillhouse.llm.words import iter_text_chunks


def encode_documents(
    docs: DataFrame, model_path: str, decode: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for each row, including the BOS and EOS tokens.

    If `decode` is set, the ids are also decoded in the same pass into a `decoded` column. This
    equals the input text, except that the model treats U+2581 as a space.

    Null text is treated as empty and yields only the BOS and EOS ids. Texts are never truncated.
    Null ids and duplicate rows are encoded like any other row, empty input returns no rows, and
    other columns are ignored.
    """

    def encode_batch(model: PieceModel, texts: list[str]) -> list[list]:
        encoded = list(map(model.encode, texts))
        columns = [list(map(len, encoded)), [ids.tobytes() for ids in encoded]]
        return [*columns, list(map(model.decode, encoded))] if decode else columns

    schema = "n_tokens bigint, ids binary" + (", decoded string" if decode else "")
    return _convert_in_batches(docs, readable("text"), model_path, encode_batch, schema)


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and the decoded `text` for each row. Null `ids` decode to an empty string."""

    def decode_batch(model: PieceModel, values: list[bytes]) -> list[list]:
        return [[model.decode(np.frombuffer(ids, ID_TYPE)) for ids in values]]

    return _convert_in_batches(
        encoded_df,
        F.coalesce("ids", F.lit(b"")),
        model_path,
        decode_batch,
        "text string",
    )


def _convert_in_batches(
    df: DataFrame,
    input_col: Column,
    model_path: str,
    convert: Callable[[PieceModel, list], list[list]],
    output_ddl: str,
) -> DataFrame:
    """Apply `convert` to `input_col` in small chunks and return `doc_id` with the new columns."""
    spark = df.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(Path(model_path).read_bytes())
    input_df = df.select("doc_id", input_col.alias("value"))
    schema = StructType([input_df.schema[0], *StructType.fromDDL(output_ddl)])
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for chunk in iter_text_chunks(batch["value"]):
                columns = convert(_load_model(broadcast_model.value), chunk.to_pylist())
                yield pa.record_batch(
                    [batch[0].slice(start, len(chunk)), *columns], arrow_schema
                )
                start += len(chunk)

    return input_df.mapInArrow(convert_partition, schema)


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> PieceModel:
    return PieceModel(content)
