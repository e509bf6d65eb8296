"""Normalization and reports on the made-up edge lines with known answers."""

import datetime as dt

import pytest

from roadlens.operators import reports
from roadlens.operators.clean import vanished_accidents
from tests.fixtures import edge_frame


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_vanished(spark):
    assert rows(vanished_accidents(edge_frame(spark))) == [(5, 1, 0)]


def _line(**overrides):
    from tests.fixtures import BASE
    from roadlens.schema import REQUIRED_COLUMNS

    return tuple({**BASE, **overrides}[c] for c in REQUIRED_COLUMNS)
