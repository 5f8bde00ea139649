"""Reports about users: duplicates, email shape, places, ages and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townsquare.operators.cleaning import CLEAN_TABLES_SQL
from townsquare.operators.analytics import with_folded_key

# Age bands at registration: (label, lowest age, highest age or None).
AGE_BANDS = (
    ("under_18", 0, 17), ("18_24", 18, 24), ("25_34", 25, 34), ("35_44", 35, 44),
    ("45_54", 45, 54), ("55_64", 55, 64), ("65_plus", 65, None),
)


def possible_duplicate_users(users: DataFrame) -> DataFrame:
    """Pairs of distinct users whose emails match ignoring case and outer white space.

    Pairs are formed by a self join on the normal form.  Addresses are shared
    by a handful of accounts at most; the number of pairs grows with the square
    of that handful, never with the table.
    """
    keyed = users.select(
        "id", F.lower(F.regexp_replace("email", r"^[\s\p{Z}]+|[\s\p{Z}]+\z", "")).alias("email")
    ).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    a = keyed.select(F.col("id").alias("id_a"), "email")
    b = keyed.select(F.col("id").alias("id_b"), "email")
    return a.join(b, "email", "inner").filter(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", "email")


EMAIL_SHAPE = r"^[^@]+@[^@.]+(\.[^@.]+)+$"


def invalid_emails(users: DataFrame) -> DataFrame:
    """Users whose email is not plainly deliverable, with the first reason found."""
    e = F.col("email")
    at_signs = F.length(e) - F.length(F.regexp_replace(e, "@", ""))
    reason = (
        F.when(e.rlike(r"\s"), "whitespace")
        .when(at_signs != 1, "at_sign")
        .when(~e.rlike(EMAIL_SHAPE), "shape")
    )
    return (
        users.filter(e.isNotNull())
        .select("id", "email", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def users_by_country(users: DataFrame) -> DataFrame:
    """Users and distinct folded cities per folded country."""
    keyed = with_folded_key(
        with_folded_key(users.select("id", "loc_country", "loc_city"), "loc_country", "country_key"),
        "loc_city", "city_key",
    )
    return keyed.groupBy("country_key").agg(
        F.min("loc_country").alias("country"),
        F.count(F.lit(1)).alias("users"),
        F.count_distinct("city_key").alias("cities"),
    ).select("country", "users", F.col("cities").cast("bigint").alias("cities"))


def city_name_variants(users: DataFrame) -> DataFrame:
    """Folded city groups spelled more than one way."""
    per_spelling = (
        users.filter(F.col("loc_city").isNotNull())
        .groupBy(F.col("loc_city").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keyed = with_folded_key(per_spelling, "spelling", "city_key")
    return (
        keyed.groupBy("city_key")
        .agg(F.min("spelling").alias("city"), F.array_sort(F.collect_list("spelling")).alias("variants"),
             F.sum("n").alias("users"))
        .filter(F.size("variants") >= 2)
        .select("city", "variants", F.col("users").cast("bigint").alias("users"))
    )


def age_in_years(birth, at):
    """Whole years from ``birth`` to ``at`` by calendar date."""
    b, a = F.to_date(birth), F.to_date(at)
    years = F.year(a) - F.year(b)
    before_birthday = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return years - F.when(before_birthday, 1).otherwise(0)


def user_age_bands(users: DataFrame) -> DataFrame:
    """Users per age band at registration; unknown when a date is missing."""
    age = age_in_years(F.col("dateOfBirth"), F.col("registerDate"))
    band = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for label, low, high in AGE_BANDS:
        band = band.when(age <= high, F.lit(label)) if high is not None else band.otherwise(F.lit(label))
    return users.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("users"))


def retention_cohorts(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Active users of each monthly registration cohort in each later month.

    Activity is first reduced to distinct (user, month) pairs, then joined to
    the user's cohort; sizes come from a separate count per cohort.
    """
    cohort_of = users.filter(F.col("registerDate").isNotNull()).select(
        F.col("id").alias("ownerId"), F.trunc("registerDate", "month").alias("cohort_month"))
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        posts.select("ownerId", "publishDate").unionByName(comments.select("ownerId", "publishDate"))
        .filter(F.col("ownerId").isNotNull() & F.col("publishDate").isNotNull())
        .select("ownerId", F.trunc("publishDate", "month").alias("active_month"))
        .distinct()
    )
    since = (F.year("active_month") - F.year("cohort_month")) * 12 + F.month("active_month") - F.month("cohort_month")
    return (
        active.join(cohort_of, "ownerId", "inner")
        .select("cohort_month", since.cast("int").alias("months_since"), "ownerId")
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort_month", "inner")
        .select("cohort_month", "months_since", "active_users", "cohort_size")
    )


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what the reports above return; the tests compare the jobs with it.
# DuckDB's strip_accents stands in for the decomposition-based folding.

POSSIBLE_DUPLICATE_USERS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
e AS (SELECT id, lower(trim(email, ' \t\n\r\f\v')) AS email FROM clean_users)
SELECT a.id AS id_a, b.id AS id_b, a.email FROM e a JOIN e b ON a.email = b.email AND a.id < b.id
WHERE a.email IS NOT NULL AND a.email <> ''
"""

INVALID_EMAILS_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT id, email, CASE WHEN regexp_matches(email, '\\s') THEN 'whitespace'
                       WHEN length(email) - length(replace(email, '@', '')) <> 1 THEN 'at_sign'
                       ELSE 'shape' END AS reason
FROM clean_users
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^\\s@]+@[^\\s@.]+(\\.[^\\s@.]+)+')
"""

USERS_BY_COUNTRY_SQL = f"""
WITH {CLEAN_TABLES_SQL},
u AS (SELECT loc_country, lower(strip_accents(loc_country)) AS ck, lower(strip_accents(loc_city)) AS city_key
      FROM clean_users)
SELECT min(loc_country COLLATE "binary") AS country, count(*) AS users, count(DISTINCT city_key) AS cities
FROM u GROUP BY ck
"""

CITY_NAME_VARIANTS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
u AS (SELECT loc_city, lower(strip_accents(loc_city)) AS ck FROM clean_users WHERE loc_city IS NOT NULL)
SELECT min(loc_city COLLATE "binary") AS city, list_sort(list_distinct(list(loc_city))) AS variants,
       count(*) AS users
FROM u GROUP BY ck HAVING count(DISTINCT loc_city) >= 2
"""

USER_AGE_BANDS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
a AS (SELECT date_sub('year', CAST(dateOfBirth AS DATE), CAST(registerDate AS DATE)) AS age FROM clean_users)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN 'under_18'
            WHEN age < 25 THEN '18_24' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44'
            WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS band,
       count(*) AS users
FROM a GROUP BY 1
"""

RETENTION_COHORTS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
c AS (SELECT id, CAST(date_trunc('month', registerDate) AS DATE) AS cohort_month FROM clean_users
      WHERE registerDate IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (SELECT DISTINCT ownerId, CAST(date_trunc('month', publishDate) AS DATE) AS m FROM
        (SELECT ownerId, publishDate FROM clean_posts UNION ALL SELECT ownerId, publishDate FROM clean_comments)
        WHERE publishDate IS NOT NULL AND ownerId IS NOT NULL),
r AS (SELECT c.cohort_month, CAST(date_sub('month', c.cohort_month, act.m) AS INTEGER) AS months_since,
             count(DISTINCT c.id) AS active_users
      FROM c JOIN act ON act.ownerId = c.id WHERE act.m >= c.cohort_month GROUP BY 1, 2)
SELECT r.cohort_month, r.months_since, r.active_users, s.cohort_size FROM r JOIN sizes s USING (cohort_month)
"""
