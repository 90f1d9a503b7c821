"""Small stored tables built by the tests, in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import json

from logbeam import schemas

UTC = dt.timezone.utc
SCHEMAS = {
    "app_log_raw": schemas.APP_LOG_RAW,
    "activity_rows": schemas.ACTIVITY,
    "seen_sets": schemas.SEEN_SET,
    "call_records": schemas.CALL,
    "contacts": schemas.CONTACT,
    "people_lines": schemas.TEXT_LINE,
    "exam_scores": schemas.SCORE,
    "access_lines": schemas.TEXT_LINE,
    "word_lines": schemas.WORD_LINE,
    "sale_detail": schemas.SALE_DETAIL,
}


def at(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-mm-dd HH:MM:SS[.fff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def ms(text: str) -> int:
    return int(at(text).timestamp() * 1000)


def startup(mid, when, uid="1", os="ios", area="beijing", ch="appstore", vs="1.0", **extra) -> str:
    obj = {"type": "startup", "mid": mid, "uid": uid, "os": os, "appid": "app", "area": area,
           "ch": ch, "vs": vs, "ts": ms(when) if isinstance(when, str) else when, **extra}
    return json.dumps(obj, ensure_ascii=False)


def event(mid, when, evid="clickItem", pgid=1, npgid=2, itemid=3, uid="1", **extra) -> str:
    obj = {"type": "event", "mid": mid, "uid": uid, "os": "ios", "appid": "app", "area": "beijing",
           "evid": evid, "pgid": pgid, "npgid": npgid, "itemid": itemid,
           "ts": ms(when) if isinstance(when, str) else when, **extra}
    return json.dumps(obj, ensure_ascii=False)


def log_rows(lines, received: str | None = None) -> list[tuple]:
    """app_log_raw rows; arrival defaults to the line's own ts."""
    rows = []
    for i, line in enumerate(lines):
        if received:
            arrival = at(received)
        else:
            try:
                arrival = dt.datetime.fromtimestamp(json.loads(line)["ts"] / 1000, UTC)
            except Exception:
                arrival = at("2024-03-10 00:00:00")
        rows.append((i, arrival, line))
    return rows


def write_tables(spark, folder, **tables) -> str:
    """Write each table as `<folder>/<name>.parquet` and return the folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
