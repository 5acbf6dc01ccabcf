"""Encodes documents as SentencePiece token ids and decodes them back to text, without a shuffle."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm.batches import slice_by_size
from faremill.llm.piece_model import PieceModel, load_model
from faremill.llm.text import text_or_empty
from faremill.shipping import ship_package

DEFAULT_MODEL = "piece_bpe_32k.model"
BATCH_BYTES = 2**20


def encode_documents(
    docs: DataFrame, model_path: str | None = None, decode: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens``, matching the sentencepiece library, without BOS or EOS tokens.

    With ``decode``, the same pass adds ``decoded``, the text that the ids decode to. ``model_path`` defaults to
    ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``; the model file is broadcast to the executors.

    Null and empty texts have no ids, and long texts are never truncated. Ties between merges with equal scores go to
    the leftmost. Duplicate rows and rows with a null id are processed normally, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    def encode(batches):
        model = load_model(model_broadcast.value)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                ids = model.encode(batch["text"][row_slice].to_pylist())
                columns = {"doc_id": batch["doc_id"][row_slice], "ids": ids}
                columns["n_tokens"] = pc.list_value_length(ids).cast(pa.int64())
                yield pa.record_batch(
                    columns | ({"decoded": _decode_batch(model, ids)} if decode else {})
                )

    schema = (
        f"{docs.select('doc_id').schema.toDDL()}, ids array<int>, n_tokens long"
        + decode * ", decoded string"
    )
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode, schema
    )


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the ``ids`` column into ``text``, preserving all other columns.

    The text is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    model_broadcast = _broadcast_model(encoded.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_batch(load_model(model_broadcast.value), ids)

    return encoded.withColumn("text", decode("ids"))


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast[bytes]:
    model_bytes = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    # Fail fast on an unsupported model, before any job starts.
    load_model(model_bytes)
    ship_package(spark)
    return spark.sparkContext.broadcast(model_bytes)


def _decode_batch(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    def decode(ids: pa.Array) -> str | None:
        id_array = ids.fill_null(-1).to_numpy() if ids.null_count else ids.to_numpy()
        return (
            model.decode(id_array)
            if 0 <= id_array.min(initial=0) and id_array.max(initial=0) < len(model)
            else None
        )

    return pa.array(
        [decode(ids.values) if ids.is_valid else None for ids in id_lists], pa.string()
    )
