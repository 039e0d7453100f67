"""Small tables of landed lines for the tests."""

import datetime as dt
import json

LINE_SCHEMA = "run_date date, feed string, fetch_id bigint, line_no bigint, record string, landed_at timestamp_ntz"


def lines_frame(spark, rows):
    """Landed lines from (run_date, feed, fetch_id, line_no, record-or-dict, landed_at) tuples."""
    out = []
    for run_date, feed, fetch_id, line_no, record, landed_at in rows:
        text = record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)
        out.append((dt.date.fromisoformat(run_date), feed, fetch_id, line_no, text, dt.datetime.fromisoformat(landed_at)))
    return spark.createDataFrame(out, LINE_SCHEMA)
