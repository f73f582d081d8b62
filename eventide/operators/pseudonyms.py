"""Phone numbers replaced by keyed tokens that still link the calls of one number."""

from __future__ import annotations

import hmac
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.operators.udfs import map_arrow_with_resource


class Tokens:
    """HMAC-SHA-256 of texts under a secret key, which :meth:`close` forgets."""

    def __init__(self, key: bytes):
        self._keyed = hmac.new(key, digestmod="sha256")

    def of(self, column: pa.Array) -> pa.Array:
        """The token of every text, nulls as nulls; each different text is worked out once."""
        coded = column.dictionary_encode()
        return pa.array([self._token(text) for text in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)

    def _token(self, text: str) -> str:
        keyed = self._keyed.copy()
        keyed.update(text.encode())
        return keyed.hexdigest()

    def close(self) -> None:
        self._keyed = None


def pseudonymise(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """``df`` with the texts in ``columns`` replaced by 64 hexadecimal digits.

    Equal texts get equal tokens in all columns and runs with the same key. The
    key travels only inside the serialised task function: it is in no column
    expression, so no plan, log or event shows it.
    """
    def replace(tokens: Tokens, batch: pa.RecordBatch) -> pa.RecordBatch:
        for name in columns:
            batch = batch.set_column(batch.schema.get_field_index(name), name, tokens.of(batch.column(name)))
        return batch

    return map_arrow_with_resource(df, lambda partition, attempt: Tokens(key), replace, Tokens.close, df.schema)
