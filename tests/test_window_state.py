"""The per-word window state over several calls, with a watermark that is not on the slide's grid."""

from collections import Counter

import pandas as pd

from tessera.streaming.feed import _sliding_window_state


class _State:
    """Stands in for Spark's group state."""

    def __init__(self):
        self.exists, self.get, self.hasTimedOut, self.watermark = False, None, False, 0

    def getCurrentWatermarkMs(self):
        return self.watermark * 1000

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark * 1000


def test_windows_stay_on_the_grid_after_an_odd_watermark():
    size, slide, state = 10, 2, _State()
    update, found = _sliding_window_state(size, slide), Counter()
    for watermark, seconds in ((0, [100, 101, 104]), (113, [113, 117]), (119, [120, 121]), (201, [])):
        state.watermark, state.hasTimedOut = watermark, not seconds
        for rows in update(("a",), iter([pd.DataFrame({"ts_s": seconds})] if seconds else []), state):
            for start, count in zip(rows["start_s"], rows["count"]):
                assert start not in found
                found[start] = count
    every = [100, 101, 104, 113, 117, 120, 121]
    expected = {s: n for s in range(80, 130, 2) if (n := sum(s <= t < s + size for t in every))}
    assert dict(found) == expected
