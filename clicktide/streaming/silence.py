"""Per-key inactivity detection using Spark's keyed state and event-time timers."""

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Pickle the processor by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class InactivityMonitor(StatefulProcessor):
    """Emit one alert per long inactivity gap, given closed windows with an ``is_active`` flag.

    The first gap is measured from the start of the first window. A completed gap is detected
    between two active windows. An ongoing gap has no row to trigger the alert, so it uses a timer.
    """

    SCHEMA = "key string, since_ms bigint, alert_ms bigint"

    def __init__(self, silence_ms: int):
        self.silence_ms = silence_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Null once the current gap has been reported.
        self.quiet_since = handle.getValueState("quiet_since", "since_ms bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        windows = sorted(
            (row.window_start_ms, row.window_end_ms, row.is_active) for row in rows
        )
        if not self.quiet_since.exists():
            since_ms = windows[0][0]
        elif (since_ms := self.quiet_since.get()[0]) is not None:
            self.handle.deleteTimer(since_ms + self.silence_ms)
        for start_ms, end_ms, is_active in windows:
            if is_active:
                if since_ms is not None and start_ms - since_ms >= self.silence_ms:
                    yield self._alert(key, since_ms)
                since_ms = end_ms
        self.quiet_since.update((since_ms,))
        if since_ms is not None:
            self.handle.registerTimer(since_ms + self.silence_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.quiet_since.update((None,))
        yield self._alert(key, expiredTimerInfo.getExpiryTimeInMs() - self.silence_ms)

    def _alert(self, key: tuple, since_ms: int) -> Row:
        return Row(key=key[0], since_ms=since_ms, alert_ms=since_ms + self.silence_ms)
