"""Tests that compare random sequences of table writes with a list-based reference model."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from starloom.sources.tables import VersionedTable
from tests.support import assert_rows, make_df, collect_rows, settings

COLUMNS = "shop int, item string, units int"
KEY = ["shop", "item"]


def reference_merge(existing, incoming):
    latest = {
        row[:2]: row
        for row in sorted(incoming, key=lambda row: row[2])
        if None not in row
    }
    existing_keys = {row[:2] for row in existing}
    return [
        *(latest.get(row[:2], row) for row in existing),
        *(row for key, row in latest.items() if key not in existing_keys),
        *(row for row in incoming if None in row),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_every_version_matches_reference_model(spark, tmp_path, seed):
    table = VersionedTable(spark, str(tmp_path), range_width=2)
    rng, snapshots = Random(seed), []

    def make_random_rows():
        shops = [None, *range(6)]
        items = [None, "a", "a", "b"]
        return [
            (rng.choice(shops), rng.choice(items), rng.randrange(9)) for _ in range(6)
        ]

    def append(existing, rows):
        table.append(make_df(spark, COLUMNS, rows).coalesce(1))
        return existing + rows

    def merge(existing, rows):
        table.merge(make_df(spark, COLUMNS, rows), KEY, latest_by=["units"])
        return reference_merge(existing, rows)

    def update(existing, _):
        target_shop = rng.randrange(6)
        table.update(col("shop") == target_shop, {"units": col("units") + 10})
        return [
            (shop, item, units + 10 * (shop == target_shop))
            for shop, item, units in existing
        ]

    def delete(existing, _):
        target_units = existing[0][2]
        table.delete(col("units") == target_units)
        return [row for row in existing if row[2] != target_units]

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        for operation in [
            append,
            *rng.sample([append, delete, *[merge] * 3, *[update] * 2], 7),
        ]:
            snapshots.append(
                operation(snapshots[-1] if snapshots else [], make_random_rows())
            )

    for version, rows in enumerate(snapshots):
        assert_rows(table.read(version), rows)
        assert table.version(version).rows_total == len(rows)

    replayed = Counter(snapshots[2])
    for *row, sign in collect_rows(table.read_changes(2, 6)):
        replayed[tuple(row)] += sign
    assert replayed == Counter(snapshots[6])
