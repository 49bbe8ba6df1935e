"""Transactions from lines that parallel writers damaged.

Two writers that append to one file can leave several records on one line, or one record torn over
two. Only damaged lines are looked at here: they are few, while files may be large.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from shroud.functions.payload import JSON_SPACE, parse_transaction


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def split_objects(text: str) -> list[str]:
    """The texts of two or more JSON objects that stand in a row, else nothing."""
    # Numbers keep their text: only the objects' extents matter.
    decoder = json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)
    parts, at, text = [], 0, text.strip(JSON_SPACE)
    try:
        while at < len(text):
            if text[at] != "{":
                return []
            end = decoder.raw_decode(text, at)[1]
            parts.append(text[at:end])
            at = end + len(text[end:]) - len(text[end:].lstrip(JSON_SPACE))
    except (ValueError, RecursionError):
        return []
    return parts if len(parts) > 1 else []


def recover_lines(damaged: DataFrame, fields: list[str]) -> DataFrame:
    """Accepted payloads in ``damaged`` (``file_path, line_no, payload``), which holds no accepted line.

    A line of several objects gives each that is accepted, ``part_no`` being its place. Two lines in a
    row that are one accepted payload when joined give it at the first line; a line is used once, and of
    overlapping pairs the earlier one counts.
    """
    from shroud.session import ship_package

    ship_package(damaged.sparkSession)

    @F.pandas_udf(ArrayType(StringType()))
    def objects(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_objects(t) if t else [])

    place = ["file_path", "line_no"]
    several = damaged.where(F.col("payload").rlike("(?s)\\}[ \\t\\r\\n]*\\{")).select(*place, F.posexplode(objects("payload")).alias("pos", "payload"))
    parts = parse_transaction(several.select(*place, (F.col("pos") + 1).alias("part_no"), "payload")).where("reason = 'accepted'")

    after = damaged.select("file_path", (F.col("line_no") - 1).alias("line_no"), F.col("payload").alias("rest"))
    joined = damaged.join(after, place).select(*place, F.lit(1).alias("part_no"), F.concat("payload", "rest").alias("payload"))
    pairs = parse_transaction(joined).where("reason = 'accepted'")
    # Pairs that overlap form a run of line numbers; every second one of a run is free to use.
    line = Window.partitionBy("file_path").orderBy("line_no")
    run = F.col("line_no") - F.row_number().over(line)
    first = F.min("line_no").over(Window.partitionBy("file_path", "run"))
    torn = pairs.withColumn("run", run).withColumn("first", first).where((F.col("line_no") - F.col("first")) % 2 == 0)
    columns = [*place, "part_no", *fields]
    return parts.select(*columns).unionByName(torn.select(*columns))
