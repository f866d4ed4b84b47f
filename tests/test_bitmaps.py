"""Test ID bitmap operations against Python sets."""

from tests.building import make_df
from wattline.plans.bitmaps import to_id_bitmaps, merge_bitmaps, exclude_ids


def ids(spark, values):
    return make_df(spark, zip(values), "id bigint")


def test_excludes_exactly_the_known_ids(spark):
    known_ids = [0, 0, 63, 64, 130, -1, -65, 2**32 - 1, 2**63 - 1, -(2**63)]
    incoming_ids = {*range(-130, 200), *known_ids, 2**32, 2**63 - 2, None}
    bitmaps = merge_bitmaps(to_id_bitmaps(ids(spark, [*known_ids, None])))
    remaining_rows = exclude_ids(ids(spark, incoming_ids), bitmaps).collect()
    assert {row.id for row in remaining_rows} == incoming_ids - set(known_ids)


def test_consecutive_ids_are_packed_64_per_row(spark):
    assert merge_bitmaps(to_id_bitmaps(spark.range(6400))).count() == 100
