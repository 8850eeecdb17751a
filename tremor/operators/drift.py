"""The fields and types that feed replies really hold, to notice a changed feed before loads break."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.replies import explode_features, query_replies
from tremor.session import ship_by_value

ship_by_value(__name__)

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "fraction"}


def json_paths(text: str | None) -> set[tuple[str, str]]:
    """All (path, type) below the top of a JSON text; none for scalars and texts that are not JSON.

    Member names are joined by dots, and ``[]`` stands for the elements of an array.  A number is an
    ``integer`` if it is written without point and exponent, else a ``fraction``.
    """
    try:
        # Only the kind of a number matters, so that its digits are never read.
        top = json.loads(text or "null", parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=lambda _: 0.0)
    except ValueError:
        return set()
    found, left = set(), [("", top)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            below = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, _TYPES[type(v)]) for p, v in below)
        left += below
    return found


def schema_drift(replies: DataFrame) -> DataFrame:
    """Per path and JSON type: the features that have it, and when replies first and last did.

    Takes the features of every successful query reply, refetched windows included.  Features are
    dealt out one by one, and each Arrow batch is summed up before the shuffle.
    """
    found = explode_features(query_replies(replies), ["requested_at"]).select("requested_at", "feature")

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.assign(found=batch["feature"].map(lambda text: list(json_paths(text)))).explode("found").dropna(subset=["found"])
            rows = rows.assign(path=rows["found"].str[0], json_type=rows["found"].str[1])
            sums = rows.groupby(["path", "json_type"])["requested_at"].agg(["size", "min", "max"]).reset_index()
            yield sums.set_axis(["path", "json_type", "n", "first", "last"], axis=1)

    sums = found.mapInPandas(sum_up, "path string, json_type string, n long, first timestamp, last timestamp")
    return sums.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_features"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
