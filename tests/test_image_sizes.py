"""Models on frames of any size against the ones that take a column of pixels."""

from __future__ import annotations

import numpy as np
import pytest

from roadgaze.operators import frame_bayes
from roadgaze.plans import photos
from roadgaze.plans.photo_models import split_images


def test_telling_positions_lie_one_in_each_cell():
    # Made-up sums: only position 5 of a 4x2 frame differs between the labels.
    sums = np.full((2, 8), 40)
    sums[0, 5] = 0
    found = frame_bayes.ClassSums(np.array([0.0, 1.0]), np.array([4, 4]), sums, np.full((2, 8), 500))
    assert frame_bayes.telling_positions(found, (4, 2), (2, 1)).tolist() == [5, 2]
