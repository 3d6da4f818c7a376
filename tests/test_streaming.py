"""Stream jobs over a landing folder the test fills file by file."""

from __future__ import annotations

import datetime as dt
import json
import os

from tunegrid import schema as S
from tunegrid.streaming import runs


def doc(*tracks):
    return json.dumps({"items": [{"added_at": "2025-03-01T00:00:00Z",
                                  "track": {"id": t, "name": n, "popularity": p,
                                            "album": {"id": "al-" + t, "name": "A"},
                                            "artists": [{"id": "ar-" + t, "name": "R"}]}}
                                 for t, n, p in tracks]})


# Made-up landed files: (file_id, path, landed_at, content).
F1 = (1, "landing/raw/playlist_20250301_100000.json", dt.datetime(2025, 3, 1, 10, 5),
      doc(("t1", "One", 10), ("t2", "Two", 20), ("t1", "One again", 11)))
F2 = (2, "landing/raw/playlist_20250302_100000.json", dt.datetime(2025, 3, 2, 10, 5),
      doc(("t1", "One v2", 30)))
BROKEN = (3, "landing/raw/playlist_20250302_110000.json", dt.datetime(2025, 3, 2, 11, 5),
          '{"items": [')
LATE = (4, "landing/raw/playlist_20250301_100000.json", dt.datetime(2025, 3, 4, 9, 0),
        doc(("t3", "Three", 5)))
COPY = (5, "landing/raw/playlist_20250305_100000.json", dt.datetime(2025, 3, 5, 10, 0), F2[3])


class Landing:
    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.src, self.ckpt, self.out = (os.path.join(root, p) for p in ("src", "ckpt", "out"))

    def land(self, *files):
        self.spark.createDataFrame(list(files), S.LANDED_FILES).coalesce(1).write.mode(
            "append").parquet(self.src)

    def run(self, job, name="job"):
        job(self.spark, self.src, os.path.join(self.ckpt, name), os.path.join(self.out, name))

    def output(self, name="job"):
        return os.path.join(self.out, name)


def test_runs_are_released_once_when_complete(spark, scratch):
    """Pages made up for the test: ``(run, page, minute, last, items)``; None stands for no items array."""
    source, checkpoint, out = (os.path.join(scratch, p) for p in ("pages", "checkpoint", "out"))
    released = {}

    def arrive(*pages):
        rows = [(run, f"p{run}", page, 0, 100, 0, None if last else "more", dt.datetime(2025, 1, 1, 0, minute, tzinfo=dt.timezone.utc),
                 None if items is None else [(None,) * 4] * items) for run, page, minute, last, items in pages]
        if rows:
            spark.createDataFrame(rows, S.API_PAGES).write.mode("append").parquet(source)
        runs.run_complete_runs(spark, source, checkpoint, out)
        now = {r.run_id: (r.completed_at.astimezone(dt.timezone.utc).minute, r.pages, r["items"])
               for r in runs.read_complete_runs(spark, out).collect()}
        new = {k: v for k, v in now.items() if k not in released}
        assert {k: now[k] for k in released} == released
        released.update(new)
        return new

    # Run 1 is complete at minute 2; its page 1 and a page after the end come again later.
    assert arrive((1, 0, 1, False, 2), (1, 1, 2, True, 1), (2, 1, 1, True, 5), (3, 0, 1, False, 1), (1, 1, 3, True, 9)) == {1: (2, 2, 3)}
    assert arrive((1, 2, 4, True, 1), (3, 2, 4, True, None), (4, 0, 4, True, 0), (4, 0, 4, True, 0)) == {4: (4, 1, 0)}
    assert arrive() == {}
    # Late pages close the gaps; run 5 has two ends at one moment and never becomes complete.
    assert arrive((2, 0, 9, False, 1), (3, 1, 8, False, 3), (5, 0, 9, True, 1), (5, 1, 9, True, 1)) == {2: (9, 2, 6), 3: (8, 3, 4)}
    assert spark.read.parquet(f"{out}/released").count() == 4
