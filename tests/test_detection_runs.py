"""Daily detection runs, the live two-stage search, and the store their verdicts live in."""

from collections import defaultdict

import numpy as np
import pytest

import brute
from test_models import png_gray


class NoCalls:
    """A detector that must not be called."""

    def load(self):
        raise AssertionError("the detector was called")


def expected_runs(frames, cached):
    """The runs one after another, each adding its verdicts to the cache."""
    dates, cached, out = defaultdict(dict), set(cached), []
    for r in frames:
        dates[r["ingested_at"].date()][r["image_id"]] = r
    for date, rows in sorted(dates.items()):
        keys = [brute.sha1(r["payload"]) for r in rows.values() if r["frame_idx"] % 6 == 0]
        images = {brute.sha1(r["payload"]): brute._gray(r["payload"]) for r in rows.values() if r["frame_idx"] % 6 == 0}
        new = {k: images[k] for k in keys if k not in cached and images[k] is not None}
        out.append((date, len(rows), len(keys), sum(k in cached for k in keys), sum(k not in cached and images[k] is None for k in keys),
                    len(new), sum((g == 255).any() for g in new.values())))
        cached |= set(new)
    return out


def test_live_search_shrinks_large_frames_and_skips_what_is_no_image(spark):
    from framesift.operators.two_stage import BrightPlateModel, BrightVehicleModel, TwoStageDetector
    sizes = []

    class Measured(BrightVehicleModel):
        def load(self):
            run = super().load()
            return lambda pixels: sizes.append(pixels.shape) or run(pixels)

    large = np.zeros((960, 1706), np.uint8)
    large[200:600, 300:900] = 255
    flat = np.zeros((90, 160), np.uint8)
    flat[10:20, 10:140] = 255
    counts = TwoStageDetector(Measured(), BrightPlateModel()).load()([png_gray(large), b"junk", png_gray(flat), png_gray(flat * 0)])
    assert counts == [1, None, 0, 0]
    assert sizes == [(480, 853, 1), (90, 160, 1), (90, 160, 1)]
