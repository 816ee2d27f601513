"""What the lake jobs store: the same in every session zone, and read back as written."""

from __future__ import annotations

import json

import pytest
from fraylake.plans import catalog, gold, lake_queries, silver
from fraylake.sources.lake import read_silver_events, read_silver_positions
from helpers import bag


def test_document_and_messages_are_read_back_as_written(spark, odd_dir):
    stored, direct = (json.loads(q.serving_json(spark, odd_dir).first().document) for q in (lake_queries, catalog))
    assert stored == direct and stored["faction_ranking"]
    assert bag(lake_queries.encode_positions(spark, odd_dir).collect()) == bag(catalog.encode_positions(spark, odd_dir).collect())
