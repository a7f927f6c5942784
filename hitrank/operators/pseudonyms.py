"""Copies of a log for outsiders: visitors under pseudonyms that only a secret can link to their names."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.functions.columns import RAW_COLUMNS, log_date, request_url


def shareable_records(records: DataFrame, secret: str) -> DataFrame:
    """Complete hits of ``records`` with pseudonyms for visitors and ``-`` for ``ident`` and ``auth_user``.

    A pseudonym is a keyed hash (HMAC-SHA-256, 32 hex digits) of the exact
    name, so equal visitors share one and the same secret gives it again.
    The secret goes to the tasks inside a function and not into an expression,
    which plans and event logs would show.  Records that are no complete hit
    are left out, as names may stand in any of their fields.
    """
    if not secret:
        raise ValueError("the secret is empty")
    key = secret.encode()

    def rename(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("visitor").dictionary_encode()
            hidden = [hmac.new(key, name.encode(), hashlib.sha256).hexdigest()[:32] for name in names.dictionary.to_pylist()]
            visitors = pa.DictionaryArray.from_arrays(names.indices, pa.array(hidden, pa.string())).cast(pa.string())
            yield batch.set_column(batch.schema.get_field_index("visitor"), "visitor", visitors)

    complete = records.dropna(subset=["visitor", "status"]).where(log_date("time_token").isNotNull() & request_url("request").isNotNull())
    kept = complete.withColumns({"ident": F.lit("-"), "auth_user": F.lit("-")}).select(
        *(c for c in records.columns if c not in RAW_COLUMNS), *RAW_COLUMNS
    )
    return kept.mapInArrow(rename, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema))
