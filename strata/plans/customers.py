"""Customer identity reports: key drift between builds and likely duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import trim_spaces
from strata.operators.joins import lookup_join
from strata.plans.gold import GOLD_CTES_SQL, Gold


def key_drift(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """How each customer's surrogate key moved between two builds of the dimension.

    A customer's key in a build is the smallest key of its id there.
    """
    old = old_dim.groupBy("customer_id").agg(F.min("customer_key").alias("old_key"))
    new = new_dim.groupBy("customer_id").agg(F.min("customer_key").alias("new_key"))
    return (old.join(new, "customer_id")
            .select("customer_id", "old_key", "new_key", (F.col("old_key") != F.col("new_key")).alias("moved")))


def duplicate_customer_candidates_of(dim_customers: DataFrame) -> DataFrame:
    """Pairs of distinct customer ids with equal trimmed, lower-cased names and birth date.

    Rows are reduced to distinct (name, birth date, id) before pairing, and
    the pairing join salts identities shared by unusually many ids.
    """
    people = (dim_customers
              .select(F.lower(trim_spaces("firstname")).alias("firstname"), F.lower(trim_spaces("lastname")).alias("lastname"),
                      "birthdate", "customer_id")
              .where(F.col("firstname").isNotNull() & F.col("lastname").isNotNull()
                     & F.col("birthdate").isNotNull() & F.col("customer_id").isNotNull())
              .distinct())
    a = people.select(F.col("customer_id").alias("customer_id_a"), "firstname", "lastname", "birthdate")
    b = people.select(F.col("customer_id").alias("customer_id_b"), F.col("firstname").alias("fb"),
                      F.col("lastname").alias("lb"), F.col("birthdate").alias("bb"))
    identity_a = F.struct("firstname", "lastname", "birthdate")
    identity_b = F.struct(F.col("fb").alias("firstname"), F.col("lb").alias("lastname"), F.col("bb").alias("birthdate"))
    pairs = lookup_join(a, b, identity_a, identity_b, how="inner",
                        extra=F.col("customer_id_a") < F.col("customer_id_b"))
    best = pairs.groupBy("customer_id_a", "customer_id_b").agg(
        F.min(F.struct("lastname", "firstname", "birthdate")).alias("m"))
    return best.select("customer_id_a", "customer_id_b", F.col("m.firstname").alias("firstname"),
                       F.col("m.lastname").alias("lastname"), F.col("m.birthdate").alias("birthdate"))


def duplicate_customer_candidates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pairs of customer ids that look like the same person (same name and birth date)."""
    return duplicate_customer_candidates_of(Gold.from_folder(spark, source_dir, as_of).dim_customers)


DUPLICATE_CUSTOMER_CANDIDATES_SQL = f"""WITH {GOLD_CTES_SQL},
p AS (SELECT DISTINCT lower(trim(firstname, ' ')) AS fn, lower(trim(lastname, ' ')) AS ln, birthdate AS bd, customer_id
      FROM dc WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND birthdate IS NOT NULL AND customer_id IS NOT NULL),
m AS (SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.ln, a.fn, a.bd,
             row_number() OVER (PARTITION BY a.customer_id, b.customer_id ORDER BY a.ln, a.fn, a.bd) AS rn
      FROM p a JOIN p b ON a.fn = b.fn AND a.ln = b.ln AND a.bd = b.bd AND a.customer_id < b.customer_id)
SELECT customer_id_a, customer_id_b, fn AS firstname, ln AS lastname, bd AS birthdate FROM m WHERE rn = 1"""
