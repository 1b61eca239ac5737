"""Published result CSV files: load any of the three layouts into the current one.

Each saved file is one row of ``saved_files`` holding the whole CSV text of one
run (a few hundred records at most), so each file is parsed inside one task
with Python's ``csv`` module, one file at a time; Spark spreads the files over
tasks and does all typing, checking and joining natively."""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import schema
from seatwise.functions.text import count_text_to_long
from seatwise.functions.time import parse_datetime

RAW_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("n_columns", T.IntegerType()), T.StructField("problem", T.StringType())]
    + [T.StructField(h, T.StringType()) for h in schema.RESULT_HEADERS]
)
KNOWN_HEADERS = {tuple(v) for v in schema.LAYOUTS.values()}


#: Records that a task holds before it passes them on.
HELD_RECORDS = 1024


def _parse_batches(batches):
    rows = _records(batches)
    while held := list(itertools.islice(rows, HELD_RECORDS)):
        yield pd.DataFrame(held, columns=[f.name for f in RAW_SCHEMA.fields]).astype({"line_no": "int64", "n_columns": "int32"})


def _parse_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of all files.  Only one file at a time is unpacked; the others stay
    in the batch as it arrived, however many files a task has."""
    kinds = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.IntegerType(): pa.int32()}
    kept = pa.schema([(f.name, kinds[f.dataType]) for f in RAW_SCHEMA.fields])
    files = (batch.slice(i, 1).to_pandas() for batch in batches for i in range(batch.num_rows))
    for records in _parse_batches(files):
        yield pa.RecordBatch.from_pandas(records, kept, preserve_index=False)


def _records(batches):
    csv.field_size_limit(1 << 31)  # a long description is no reason to stop
    names = [f.name for f in RAW_SCHEMA.fields]
    for pdf in batches:
        for path, content in zip(pdf["file_path"], pdf["content"]):
            if content is None:
                yield dict.fromkeys(names) | {"file_path": path, "line_no": 0, "n_columns": 0, "problem": "no_content"}
                continue
            text = content[1:] if content.startswith("﻿") else content
            reader = csv.reader(io.StringIO(text, newline=""))
            header = next(reader, None)
            if header is None:
                continue
            known = tuple(header) in KNOWN_HEADERS
            for n, rec in enumerate(reader, start=1):
                row = dict.fromkeys(names)
                row.update(file_path=path, line_no=n, n_columns=len(header))
                if not known:
                    row["problem"] = "unknown_header"
                elif len(rec) != len(header):
                    row["problem"] = "field_count"
                else:
                    for h, v in zip(header, rec):
                        row[h] = v if v != "" else None
                yield row


def parse_files(saved_files: DataFrame) -> DataFrame:
    """One raw string row per CSV record, with a problem note for bad ones."""
    return saved_files.select("file_path", "content").mapInArrow(_parse_arrow, RAW_SCHEMA)


def typed(raw: DataFrame) -> DataFrame:
    """Cast raw records to the current 24-column layout."""
    cols = []
    for name, header, dtype in schema.RESULT_COLUMNS:
        c = F.col(header)
        if isinstance(dtype, T.LongType):
            c = count_text_to_long(c)
        elif isinstance(dtype, T.DoubleType):
            c = c.try_cast("double")
        elif isinstance(dtype, T.TimestampNTZType):
            c = parse_datetime(c)
        cols.append(c.alias(header))
    return raw.select("file_path", "line_no", "n_columns", *cols)


def load(saved_files: DataFrame) -> DataFrame:
    """Good records of every file in the current layout."""
    raw = parse_files(saved_files)
    return typed(raw.where(F.col("problem").isNull()))


def quarantine(saved_files: DataFrame) -> DataFrame:
    """Records of unknown layouts or with a wrong field count, and files without content."""
    return parse_files(saved_files).where(F.col("problem").isNotNull()) \
        .select("file_path", "line_no", "problem")
