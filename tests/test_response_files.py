"""Saved responses read back character by character.  All responses are made up for the test."""

import json
import os

from mietwerk.sources.response_files import import_response_files


def test_responses_are_read_as_saved(spark, scratch):
    bodies = ['{"a": "ä\\u2028"}\r\n ', "", None, "  x\ny  "]
    os.makedirs(os.path.join(scratch, "pages"))

    def lines(name, rows):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.writelines(json.dumps({k: v for k, v in r.items() if v is not None}, ensure_ascii=False) + "\n" for r in rows)

    common = {"site": "s", "kind": "detail", "url": "u", "fetched_at": "2026-03-02T01:02:03.123456+02:00"}
    lines("api.json", [common | {"capture_id": i, "body": b} for i, b in enumerate(bodies)])
    lines("manifest.json", [common | {"capture_id": 10 + i, "file": None if bodies[i] is None else f"{i}.html"} for i in (0, 1, 2, 3, 3)])
    for i, b in enumerate(bodies):
        if b is not None:
            with open(os.path.join(scratch, "pages", f"{i}.html"), "wb") as f:
                f.write(b.encode())
    rows = import_response_files(spark, *(os.path.join(scratch, n) for n in ("api.json", "manifest.json", "pages"))).collect()
    want = [*enumerate(bodies), *((10 + i, b) for i, b in enumerate(bodies)), (13, bodies[3])]
    assert sorted((r.capture_id, r.body or "", r.body is None) for r in rows) == sorted((i, b or "", b is None) for i, b in want)
    assert {r.fetched_at.timestamp() for r in rows} == {1772406123.123456}
