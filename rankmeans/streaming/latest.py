"""Track the latest row per key in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Bucket adjacent keys into one state entry, because each entry that a batch touches costs a call into Python.
_KEYS_PER_STATE_ENTRY = 512


def with_previous_latest_rows(
    stream_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """For each key in a micro-batch, add its latest row from earlier batches, as ordered by ``order_by``.

    The new ``fresh`` column is false for the added rows. The key and ordering columns must be non-null integers.
    A batch reads and writes only the state for its own keys. Each task first reduces its input to one row per key, so
    hot keys do not cause skew.
    """
    sort_cols = [key, *order_by]

    def get_latest_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(sort_cols).drop_duplicates(key, keep="last")

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_pdf = pd.concat(get_latest_rows(pdf[[*sort_cols, "row"]]) for pdf in pdfs)
        state_pdf = (
            pd.DataFrame(dict(zip(new_pdf.columns, state.get)))
            if state.exists
            else new_pdf[:0]
        )
        state.update(
            tuple(
                values.tolist()
                for _, values in get_latest_rows(
                    pd.concat([state_pdf, new_pdf])
                ).items()
            )
        )
        yield state_pdf.loc[state_pdf[key].isin(new_pdf[key]), ["row"]]

    serialized_df = stream_df.select(*sort_cols, F.to_json(F.struct("*")).alias("row"))
    reduced_df = serialized_df.mapInPandas(
        lambda pdfs: map(get_latest_rows, pdfs), serialized_df.schema
    )
    state_schema = ", ".join(
        [*(f"{name} array<bigint>" for name in sort_cols), "row array<string>"]
    )
    previous_json_df = (
        reduced_df.withColumn("entry_no", F.expr(f"{key} div {_KEYS_PER_STATE_ENTRY}"))
        .groupBy("entry_no")
        .applyInPandasWithState(
            update_state,
            "row string",
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    previous_df = previous_json_df.select(
        F.inline(F.array(F.from_json("row", stream_df.schema)))
    )
    return stream_df.withColumn("fresh", F.lit(True)).union(
        previous_df.withColumn("fresh", F.lit(False))
    )
