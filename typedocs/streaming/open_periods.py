"""When each bulletin was open for applications, followed live through its revisions.

Every path has a small state: its versions that wait for their turn, and the
period that is open now. Versions are taken in the order in which they landed,
once the watermark has passed them, whatever order the log has. A period closes
when its deadline passes, by a timer; no new file is needed for it. Paths share
groups, whose state and timer serve all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from typedocs.streaming.landings import timed

#: Versions that wait and periods that are open, each as one column of values per field.
STATE = (
    "waiting_paths array<string>, landed array<bigint>, deadlines array<bigint>, "
    "open_paths array<string>, opened array<bigint>, closes array<bigint>, versions array<bigint>"
)
#: Paths are dealt to this many groups at most: a call for each path would take far longer than the work in it.
GROUPS = 16_384
PERIOD = "path string, opened bigint, closed bigint, versions bigint"
Open = tuple[int, int, int]


def advance(open_now: Open | None, waiting: dict[int, int], now: int) -> tuple[Open | None, dict[int, int], list[Open]]:
    """Move one path on to the time ``now``: its open period (start, deadline, versions), the versions still waiting, and the periods that closed.

    ``waiting`` maps landing times to deadlines; all times are whole numbers of one unit.
    """
    closed = []
    for landed in sorted(t for t in waiting if t <= now):
        deadline = waiting[landed]
        if open_now and open_now[1] < landed:
            closed.append(open_now)
            open_now = None
        if deadline > landed:
            open_now = (open_now[0], deadline, open_now[2] + 1) if open_now else (landed, deadline, 1)
        elif open_now:
            closed.append((open_now[0], landed, open_now[2]))
            open_now = None
    if open_now and open_now[1] < now:
        closed.append(open_now)
        open_now = None
    return open_now, {t: d for t, d in waiting.items() if t > now}, closed


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    waiting: dict[str, dict[int, int]] = defaultdict(dict)
    open_now: dict[str, Open] = {}
    if state.exists:
        paths, landed, deadlines, open_paths, *periods = state.get
        for path, time, deadline in zip(paths, landed, deadlines, strict=True):
            waiting[path][time] = deadline
        open_now = dict(zip(open_paths, zip(*periods, strict=True), strict=True))
    if not state.hasTimedOut:
        for batch in batches:
            for path, time, deadline in zip(batch["path"], batch["landed"].tolist(), batch["deadline"].tolist(), strict=True):
                waiting[path][time] = deadline
    now = state.getCurrentWatermarkMs()
    left, still_open, closed = [], [], []
    for path in waiting.keys() | open_now.keys():
        period, later, over = advance(open_now.get(path), waiting.get(path, {}), now * 1000)
        left += [(path, *version) for version in later.items()]
        still_open += [(path, *period)] if period else []
        closed += [(path, *p) for p in over]
    if left or still_open:
        columns = lambda rows, width: [list(c) for c in zip(*rows, strict=True)] or [[] for _ in range(width)]
        state.update((*columns(left, 3), *columns(still_open, 4)))
        due = min([v[1] for v in left] + [p[2] for p in still_open])
        state.setTimeoutTimestamp(max(due // 1000, now) + 1)
    elif state.exists:
        state.remove()
    if closed:
        yield pd.DataFrame(closed, columns=["path", "opened", "closed", "versions"])


def open_periods(versions: DataFrame, late: str = "1 day") -> DataFrame:
    """``path, opened_at, closed_at, versions`` of each period in which a bulletin was open.

    ``versions`` is a stream of ``path, landed_at, end_date``; rows without a
    path only carry the time, versions without an end date are ignored. A version
    keeps its path open from its landing to the end of its last day (UTC), or to
    the next version, if that comes first. Periods that touch are one.
    """
    deadline = F.unix_date(F.col("end_date")).cast("bigint") * 86_400_000_000 + 86_400_000_000
    group = F.pmod(F.xxhash64("path"), F.lit(GROUPS))
    dated = timed(versions, late, "end_date IS NOT NULL").select(
        group.alias("group"), "path", "landed_at", F.unix_micros("landed_at").alias("landed"), deadline.alias("deadline")
    )
    periods = dated.groupBy("group").applyInPandasWithState(_follow, PERIOD, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return periods.select("path", F.timestamp_micros("opened").alias("opened_at"), F.timestamp_micros("closed").alias("closed_at"), "versions")
