"""Live jobs give what a batch run over the same events gives, however the events arrive."""

import datetime as dt
import os

import pyarrow.parquet as pq

from pitchside import jobs
from pitchside.operators.sides import team_matches

UPDATES_SCHEMA = (
    "update_id bigint, match_id bigint, league string, season string, match_date date, "
    "home_team string, away_team string, status string, home_goals int, away_goals int, "
    "result string, seq int, event_time timestamp, received_at timestamp"
)


def _event(uid, mid, league, home, away, status, hg, ag, res, seq):
    at = dt.datetime(2026, 8, 1, 15, 0) + dt.timedelta(minutes=uid)
    return (uid, mid, league, "2026/27", dt.date(2026, 8, 1 + mid % 5), home, away, status, hg, ag, res, seq, at, at)


# Made-up live events in three deliveries: scores change, one match is corrected
# after its final whistle, one is abandoned, one never finishes, one repeats.
DELIVERIES = [
    [
        _event(1, 1, "L1", "A", "B", "live", 1, 0, None, 1),
        _event(2, 2, "L1", "C", "D", "final", 0, 0, "D", 2),
        _event(3, 3, "L2", "E", "F", "final", 2, 1, "H", 1),
    ],
    [
        _event(4, 1, "L1", "A", "B", "final", 1, 1, "D", 3),
        _event(5, 4, "L1", "B", "C", "abandoned", None, None, None, 1),
        _event(6, 5, "L2", "F", "E", "live", 0, 2, None, 1),
        _event(3, 3, "L2", "E", "F", "final", 2, 1, "H", 1),
    ],
    [
        _event(7, 1, "L1", "A", "B", "corrected", 2, 1, "H", 4),
        _event(8, 6, "L1", "D", "A", "final", 0, 3, "A", 2),
    ],
]


def _all_events(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], UPDATES_SCHEMA)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _sources(spark, tmp_path):
    src = str(tmp_path / "updates")
    for i, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, UPDATES_SCHEMA).coalesce(1).write.parquet(f"{src}/{i}")
    # One file per delivery directly under the source folder, streamed one per batch.
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    for i in range(len(DELIVERIES)):
        part = [f for f in os.listdir(f"{src}/{i}") if f.endswith(".parquet")][0]
        os.link(f"{src}/{i}/{part}", f"{flat}/delivery-{i}.parquet")
    return flat


def _forget_last_commit(checkpoint, aside):
    """As after a crash between a batch's write and its commit: the restarted query replays that batch."""
    commits = checkpoint / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    aside.mkdir()
    for name in (str(last), f".{last}.crc"):
        if (commits / name).exists():
            (commits / name).rename(aside / name)


def plain_overdue(events, hours=3):
    """Overdue matches by a plain reading of all events."""
    matches, out = {}, set()
    for e in events:
        matches.setdefault(e.match_id, []).append(e)
    clock = max((e.received_at for e in events), default=None)
    for match_id, own in matches.items():
        started = min((e.event_time for e in own if e.status == "live"), default=None)
        closed = min((e.received_at for e in own if e.status in ("final", "corrected", "postponed", "abandoned")), default=None)
        if started is None:
            continue
        due = started + dt.timedelta(hours=hours)
        if due < clock and (closed is None or closed > due):
            last = max(own, key=lambda e: (e.seq, e.update_id))
            out.add((match_id, last.league, last.season, last.home_team, last.away_team, started, due, closed))
    return out


def test_overdue_results_of_the_stored_events(spark, data_dir):
    for name in ("sf0.001", "odd"):
        events = spark.read.parquet(f"{data_dir}/{name}/result_updates.parquet").collect()
        want = plain_overdue(events)
        assert want and {tuple(r) for r in jobs.overdue_live_results(spark, f"{data_dir}/{name}").collect()} == want
