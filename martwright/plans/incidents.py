"""Ad-hoc analytics, validation and current-state jobs over the incident fact table.

Races group ignoring case and are reported upper-case; the blank race ``''`` is
its own group.  All grouped counts use hash aggregation with partial
aggregation before the shuffle, so a hot place or race never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start, utc_date, utc_midnight_after
from martwright.functions.numeric import share_half_away
from martwright.functions.text import fold, is_ascii_digits, race_group
from martwright.operators.ordering import top_k_ranked
from martwright.operators.quality import Constraints, count_violations, reasons_array, too_long
from martwright.sources.store import store_table
from martwright.sources.tables import read_table

INCIDENT_COLUMNS = ["id", "name", "date", "manner_of_death", "armed", "age", "gender", "race", "city", "state",
                    "signs_of_mental_illness", "threat_level", "flee", "body_camera", "received_at"]

# Declared text widths of the incident table.
INCIDENT_WIDTHS = {
    "name": 255, "manner_of_death": 50, "armed": 50, "age": 3, "gender": 1, "race": 1, "city": 255,
    "state": 255, "signs_of_mental_illness": 10, "threat_level": 50, "flee": 50, "body_camera": 10,
}

# Race codes accepted by validation (compared ignoring case).
RACE_CODES = ("W", "B", "H", "A", "N", "O")
GENDER_CODES = ("M", "F")
FLAG_VALUES = ("TRUE", "FALSE")
# Widths checked by validation's too_long rule.
VALIDATED_WIDTHS = {"name": 255, "armed": 50, "age": 3, "city": 255}

# A report is late when it arrives on or after midnight UTC starting this many days after the incident.
LATE_AFTER_DAYS = 31


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def incidents_by_state_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_incidents(spark, data_dir)
            .groupBy("state", race_group("race").alias("race"))
            .agg(F.count(F.lit(1)).alias("n")))


def incidents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_incidents(spark, data_dir)
            .groupBy(F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("n_ids")))


def incidents_monthly_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_incidents(spark, data_dir).filter(F.col("date").isNotNull())
            .groupBy(month_start("date").alias("month"), race_group("race").alias("race"))
            .agg(F.count(F.lit(1)).alias("n")))


def body_camera_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    grouped = (_incidents(spark, data_dir)
               .groupBy(race_group("race").alias("race"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("body_camera") == "TRUE").alias("n_camera")))
    return grouped.withColumn("share", (F.col("n_camera") / F.col("n")).cast("double"))


def threat_by_mental_illness(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_incidents(spark, data_dir)
            .groupBy("threat_level", "signs_of_mental_illness")
            .agg(F.count(F.lit(1)).alias("n")))


def age_profile_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age statistics per race from the age text; only 1 to 3 ASCII digits count as an age."""
    age = F.when(is_ascii_digits("age"), F.col("age").cast("int"))
    return (_incidents(spark, data_dir)
            .groupBy(race_group("race").alias("race"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(age).alias("n_known"),
                 F.avg(age).cast("double").alias("avg_age"), F.min(age).alias("min_age"),
                 F.max(age).alias("max_age")))


def top_places_by_incidents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k places with the most incident rows; place_key folds case and accents only."""
    key = fold(F.concat(F.col("state"), F.lit("-"), F.col("city")))
    counted = _incidents(spark, data_dir).groupBy(key.alias("place_key")).agg(F.count(F.lit(1)).alias("n"))
    return top_k_ranked(counted, [F.col("n").desc(), F.col("place_key").asc_nulls_last()], k)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports received on or after midnight UTC starting 31 days after the incident date."""
    inc = _incidents(spark, data_dir)
    return (inc.filter(F.col("date").isNotNull()
                       & (F.col("received_at") >= utc_midnight_after("date", LATE_AFTER_DAYS)))
            .select("id", "date", "received_at",
                    F.datediff(utc_date("received_at"), F.col("date")).alias("delay_days")))


def latest_versions(incidents: DataFrame) -> DataFrame:
    """The newest received version of every non-NULL id.

    One aggregate per id picks the row with the greatest ``received_at`` (rows
    equal in id and received_at are identical copies).  Whole rows are sorted for
    it, so they are first dealt over tasks by id: a task then sorts a share that
    the number of shuffle partitions sets, not all rows of a large compressed file.
    """
    others = [c for c in incidents.columns if c not in ("id", "received_at")]
    latest = (incidents.filter(F.col("id").isNotNull())
              .repartition("id").groupBy("id")
              .agg(F.max(F.struct("received_at", *others)).alias("_v")))
    flat = latest.select("id", F.col("_v.received_at").alias("received_at"),
                         *[F.col(f"_v.{c}").alias(c) for c in others])
    return flat.select(*incidents.columns)


def incident_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every incident, stored as a table."""
    return store_table(latest_versions(_incidents(spark, data_dir)), "incident_current")


def distribution_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The race distribution as it stood at the start of each month, from what had arrived by then.

    A version counts from the first month start after it arrived until a later version of its id
    does.  Each id therefore adds to one race and takes from another only in months when it changed; these
    changes are summed per month and race, and the running totals need no further look at the incidents.
    """
    as_of = F.add_months(month_start(utc_date("received_at")), 1)
    known = (_incidents(spark, data_dir).filter(F.col("id").isNotNull() & F.col("received_at").isNotNull())
             .groupBy("id", as_of.alias("as_of")).agg(F.max(F.struct("received_at", race_group("race").alias("race"))).alias("last")))
    # At most one row per id and month is left.
    before = F.lag(F.col("last")).over(Window.partitionBy("id").orderBy("as_of"))
    change = F.array(F.struct(F.col("last.race").alias("race"), F.lit(1).alias("change")),
                     F.when(F.col("before").isNotNull(), F.struct(F.col("before.race").alias("race"), F.lit(-1).alias("change"))))
    changes = (known.withColumn("before", before).select("as_of", F.inline(F.array_compact(change)))
               .groupBy("as_of", "race").agg(F.sum("change").alias("change")))

    # From here on there is one row per month and race.
    months = Window.partitionBy("race").orderBy("as_of")
    until = F.coalesce(F.add_months(F.lead("as_of").over(months), -1), F.max("as_of").over(Window.partitionBy()))
    steps = changes.select("race", "as_of", F.sum("change").over(months).alias("n"), until.alias("until"))
    counts = steps.filter("n > 0").select("race", "n", F.explode(F.sequence("as_of", "until", F.expr("interval 1 month"))).alias("as_of"))
    total = F.sum("n").over(Window.partitionBy("as_of"))
    return counts.select("as_of", "race", "n", share_half_away(F.col("n"), total).alias("proportion"))


def incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids received more than once: arrivals, distinct versions, and whether content changed.

    A version is one ``received_at``; ``corrected`` is true when the versions differ in
    any column other than ``received_at`` (a correction rather than a plain re-send).
    """
    inc = _incidents(spark, data_dir)
    content = F.struct(*[c for c in INCIDENT_COLUMNS if c not in ("id", "received_at")])
    return (inc.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_received"), F.count_distinct("received_at").alias("n_versions"),
                 F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
                 (~F.min(content).eqNullSafe(F.max(content))).alias("corrected"))
            .filter(F.col("n_received") > 1))


def constraint_check_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = Constraints(not_null=("id",), unique_keys=(("id",),), max_length=INCIDENT_WIDTHS)
    return count_violations(_incidents(spark, data_dir), rules)


def _not_one_of(col: str, allowed: tuple[str, ...]) -> F.Column:
    return ~F.col(col).isin(*allowed)


def validation_reasons() -> F.Column:
    """Sorted names of the domain rules a row breaks; NULL text other than date breaks none."""
    checks = [
        ("age_invalid", (F.col("age") != "") & ~is_ascii_digits("age")),
        ("date_missing", F.col("date").isNull()),
        ("flag_invalid", _not_one_of("signs_of_mental_illness", FLAG_VALUES) | _not_one_of("body_camera", FLAG_VALUES)),
        ("gender_invalid", (F.col("gender") != "") & _not_one_of("gender", GENDER_CODES)),
        ("race_invalid", (F.col("race") != "") & ~F.upper(F.col("race")).isin(*RACE_CODES)),
        ("too_long", F.greatest(*[F.coalesce(too_long(c, w), F.lit(False)) for c, w in VALIDATED_WIDTHS.items()])),
    ]
    return reasons_array(checks)


def incident_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted rows and the quarantine in one pass; return the quarantine.

    Both go to one stored table partitioned by an ``accepted`` flag, so the fact is
    read once; each half is published as its own view.
    """
    flagged = _incidents(spark, data_dir).withColumn("reasons", validation_reasons())
    flagged = flagged.withColumn("accepted", F.size("reasons") == 0)
    stored = store_table(flagged, "incidents_validated", partition_by=["accepted"])
    stored.filter(F.col("accepted")).select(*INCIDENT_COLUMNS).createOrReplaceTempView("incidents_accepted")
    quarantine = stored.filter(~F.col("accepted")).select(*INCIDENT_COLUMNS, "reasons")
    quarantine.createOrReplaceTempView("incidents_quarantine")
    return quarantine

# --- reference SQL (DuckDB) -----------------------------------------------------------------

_DAY_US = 86_400_000_000
_INCIDENT_COLS = ", ".join(INCIDENT_COLUMNS)

REFERENCE_SQL = {
    "incidents_by_state_race": "SELECT state, upper(race) AS race, count(*) AS n FROM incidents GROUP BY 1, 2",
    "incidents_per_year": ("SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n, count(DISTINCT id) AS n_ids "
                           "FROM incidents GROUP BY 1"),
    "incidents_monthly_by_race": ("SELECT CAST(date_trunc('month', date) AS DATE) AS month, upper(race) AS race, "
                                  "count(*) AS n FROM incidents WHERE date IS NOT NULL GROUP BY 1, 2"),
    "body_camera_by_race": ("SELECT upper(race) AS race, count(*) AS n, count(*) FILTER (WHERE body_camera = 'TRUE') "
                            "AS n_camera, CAST(n_camera AS DOUBLE) / n AS share FROM incidents GROUP BY 1"),
    "threat_by_mental_illness": ("SELECT threat_level, signs_of_mental_illness, count(*) AS n FROM incidents "
                                 "GROUP BY 1, 2"),
    "age_profile_by_race": (
        "SELECT upper(race) AS race, count(*) AS n, count(a) AS n_known, avg(a) AS avg_age, "
        "CAST(min(a) AS INTEGER) AS min_age, CAST(max(a) AS INTEGER) AS max_age FROM (SELECT race, "
        "CASE WHEN regexp_full_match(age, '[0-9]{1,3}') THEN CAST(age AS INTEGER) END AS a FROM incidents) GROUP BY 1"),
    "top_places_by_incidents": (
        "SELECT CAST(rank AS INTEGER) AS rank, place_key, n FROM (SELECT place_key, n, row_number() OVER "
        "(ORDER BY n DESC, place_key) AS rank FROM (SELECT lower(strip_accents(state || '-' || city)) AS place_key, "
        "count(*) AS n FROM incidents GROUP BY 1)) WHERE rank <= 20"),
    "late_arrivals": (
        f"SELECT id, date, received_at, CAST(floor(epoch_us(received_at) / {_DAY_US}) - (date - DATE '1970-01-01') "
        f"AS INTEGER) AS delay_days FROM incidents WHERE date IS NOT NULL AND epoch_us(received_at) >= "
        f"(date - DATE '1970-01-01' + 31) * {_DAY_US}"),
    "incident_current": (f"SELECT {_INCIDENT_COLS} FROM incidents WHERE id IS NOT NULL QUALIFY row_number() OVER "
                         f"(PARTITION BY id ORDER BY received_at DESC) = 1"),
    "incident_validate": (
        f"SELECT * FROM (SELECT {_INCIDENT_COLS}, list_sort(list_filter([CASE WHEN age <> '' AND NOT "
        f"regexp_full_match(age, '[0-9]{{1,3}}') THEN 'age_invalid' END, "
        f"CASE WHEN date IS NULL THEN 'date_missing' END, "
        f"CASE WHEN signs_of_mental_illness NOT IN ('TRUE', 'FALSE') OR body_camera NOT IN ('TRUE', 'FALSE') "
        f"THEN 'flag_invalid' END, CASE WHEN gender <> '' AND gender NOT IN ('M', 'F') THEN 'gender_invalid' END, "
        f"CASE WHEN race <> '' AND upper(race) NOT IN ('W', 'B', 'H', 'A', 'N', 'O') THEN 'race_invalid' END, "
        f"CASE WHEN length(name) > 255 OR length(armed) > 50 OR length(age) > 3 OR length(city) > 255 "
        f"THEN 'too_long' END], lambda x: x IS NOT NULL)) AS reasons FROM incidents) WHERE len(reasons) > 0"),
    "incident_revisions": (
        "SELECT id, count(*) AS n_received, count(DISTINCT received_at) AS n_versions, min(received_at) AS "
        "first_received_at, max(received_at) AS last_received_at, count(DISTINCT (name, date, manner_of_death, "
        "armed, age, gender, race, city, state, signs_of_mental_illness, threat_level, flee, body_camera)) > 1 "
        "AS corrected FROM incidents WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"),
    "constraint_check_incidents": " UNION ALL ".join(
        ["SELECT 'not_null' AS rule, 'id' AS \"column\", CAST(NULL AS INTEGER) AS \"limit\", "
         "count(*) FILTER (WHERE id IS NULL) AS violations FROM incidents",
         "SELECT 'primary_key', 'id', NULL, coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM incidents "
         "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"]
        + [f"SELECT 'max_length', '{c}', {w}, count(*) FILTER (WHERE length({c}) > {w}) FROM incidents"
           for c, w in INCIDENT_WIDTHS.items()]),
    "distribution_as_known": (
        "WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)) + INTERVAL 1 MONTH, "
        "date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of FROM incidents), "
        "k AS (SELECT as_of, id, upper(arg_max(race, received_at)) AS race FROM m JOIN incidents ON id IS NOT NULL AND "
        "epoch_us(received_at) < (as_of - DATE '1970-01-01') * 86400000000 GROUP BY as_of, id) "
        "SELECT as_of, race, n, CAST((2 * n * 10000 + total) // (2 * total) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) "
        "AS proportion FROM (SELECT as_of, race, count(*) AS n, sum(count(*)) OVER (PARTITION BY as_of) AS total FROM k GROUP BY 1, 2)"),
}
