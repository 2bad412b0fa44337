"""Place matching on small invented names: every pair within two edits is found, and suffixes are no trap."""

import random

from pyspark.sql import functions as F

from martwright.plans.places import field_reports_to_warehouse, place_name_matching
from martwright.sources.tables import TABLE_SCHEMAS


def write_tables(spark, folder, places, cities):
    for table in ("place_income", "place_poverty", "place_race_share", "place_schooling"):
        width = TABLE_SCHEMAS[table].count(",") - 1
        spark.createDataFrame([("XX", p, *["50"] * width) for p in places], TABLE_SCHEMAS[table]).write.parquet(
            f"{folder}/{table}.parquet")
    rows = spark.createDataFrame([(i, "XX", c) for i, c in enumerate(cities)], "id bigint, state string, city string")
    declared = spark.createDataFrame([], TABLE_SCHEMAS["incidents"]).schema
    rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in declared]
                ).write.parquet(f"{folder}/incidents.parquet")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_within_two_edits(spark, scratch):
    # Invented names with random slips, so that many pairs lie just inside and just outside the bound.
    draw = random.Random(5)
    places = sorted({"".join(draw.choice("abc") for _ in range(draw.randint(1, 9))) for _ in range(60)})
    cities = sorted({"".join(draw.choice("abc") for _ in range(draw.randint(1, 9))) for _ in range(80)} - set(places))
    write_tables(spark, scratch, places, [*cities, "sprngfeld"])
    found = {r.city: r for r in place_name_matching(spark, scratch).collect()}
    for city in cities:
        near = {p: distance(city, p) for p in places}
        best = min(near.values())
        want = (best, sum(d == best for d in near.values())) if best <= 2 else (None, 0)
        assert (found[city].distance, found[city].n_candidates) == want, city


def test_written_name_comes_before_stripped_name(spark, scratch):
    write_tables(spark, scratch, ["Mill", "Mill City", "Springfield"], ["Mill City ", "Sprngfeld"])
    found = {r.city: (r.matched_city, r.distance) for r in place_name_matching(spark, scratch).collect()}
    assert found["Sprngfeld"] == ("Springfield", 2)
    assert found["Mill City "] == ("Mill City", 0)


def test_reports_get_the_measures_of_the_place_meant(spark, scratch):
    write_tables(spark, scratch, ["Springfield", "Alder", "Elder", "Oak Hill city"], [])
    typed = ["Springfield", "Sprngfield", "oak hill CITY ", "Ilder", "Zzzzzzzz", ""]
    spark.createDataFrame([(i, "XX", c, "W", None) for i, c in enumerate(typed)], TABLE_SCHEMAS["field_reports"]).write.parquet(
        f"{scratch}/field_reports.parquet")
    found = {r.city: (r.method, r.median_income) for r in field_reports_to_warehouse(spark, scratch).collect()}
    assert found == {"Springfield": ("exact", 50), "Sprngfield": ("fuzzy", 50), "oak hill CITY ": ("normalized", 50),
                     "Ilder": ("ambiguous", None), "Zzzzzzzz": ("none", None), "": ("none", None)}
    assert spark.table("field_reports_review").count() == 3
