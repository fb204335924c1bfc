"""Topic reads: offset specs, bounded batch scans and unbounded streams."""

from __future__ import annotations

import os
import uuid

import pytest

from tidelake.schemas import LOG_SCHEMA
from tidelake.sources import log as logsrc


def sample(spark):
    rows = [(None, b"v", "Transaction", p, o, None, 0) for p in (0, 1) for o in range(10)]
    rows.append((None, b"v", "Transaction", 0, 3, None, 0))  # a repeated row
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.mark.parametrize("start,end,expected", [
    ("earliest", "latest", 21),
    ('{"Transaction": {"0": 5}}', "latest", 5 + 10),
    ('{"Transaction": {"0": 5, "1": -2}}', '{"Transaction": {"0": 7, "1": 2}}', 2 + 2),
    ('{"Transaction": {"0": -1}}', "latest", 10),
    ("earliest", '{"Transaction": {"0": -2, "1": -1}}', 10),
    ('{"Transaction": {"0": 4}}', '{"Transaction": {"0": 4}}', 10),
    ("latest", "latest", 0),
])
def test_batch_offsets(spark, start, end, expected):
    assert logsrc.topic_batch_scan(sample(spark), "Transaction", start, end).count() == expected


def test_offset_spec_errors():
    with pytest.raises(ValueError):
        logsrc.parse_offsets('{"Other": {"0": 1}}', "Transaction", logsrc.EARLIEST)
    with pytest.raises(ValueError):
        logsrc.parse_offsets('{"Transaction": {"0": -5}}', "Transaction", logsrc.EARLIEST)
