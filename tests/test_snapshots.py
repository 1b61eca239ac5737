"""Reading saved result files, on made-up records."""

import tracemalloc

import pandas as pd
import pyarrow as pa

from seatwise.sources import snapshots


def test_saved_records_leave_a_task_in_small_parts():
    lines = "\n".join(["a,b", *["1,2"] * 3000])
    parts = list(snapshots._parse_batches([pd.DataFrame({"file_path": ["x", "y", "z"], "content": [lines] * 3})]))
    assert sum(map(len, parts)) == 9000 and max(map(len, parts)) <= 5000


def test_one_saved_file_is_unpacked_at_a_time():
    content = "a,b\n" + '"' + "x" * 1_000_000 + '",2\n'
    files = pa.RecordBatch.from_pydict({"file_path": [str(i) for i in range(40)], "content": [content] * 40})
    tracemalloc.start()
    try:
        parts = list(snapshots._parse_arrow(iter([files])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [r["file_path"] for part in parts for r in part.to_pylist()] == [str(i) for i in range(40)]
    assert peak < 15_000_000
