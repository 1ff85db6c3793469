"""Products that the same users look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A user's products are paired in parts of about this many, so that no task pairs all
# products of a user who has seen most of the catalogue.
PART = 1000


def product_visits(gold: DataFrame) -> DataFrame:
    """Each user_id with each product page it has been on, once.

    Case, query strings, fragments and trailing slashes of pages don't matter, nor do
    outer spaces of user ids.
    """
    page = F.regexp_replace(F.regexp_extract(F.lower("payload_page"), r"^[^?#]*", 0), "/+$", "")
    return (gold.where("user_id IS NOT NULL").select(F.trim("user_id").alias("user_id"), page.alias("product"))
            .where(F.col("product").startswith("/product/")).distinct())


def similar_products(visits: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products that most share each product's visitors, at least two of them.

    ``visits`` has each user_id and product once.  Similarity is the cosine of the two
    sets of visitors; of equally similar products, the first by name come first.

    Two shared visitors are at least one beside the busiest, so that user, often an
    internal account with a large part of all visits, is only counted in the pairs that
    others have made.
    """
    visits = visits.checkpoint()
    busiest = visits.groupBy("user_id").agg(F.count("*").alias("seen")).agg(F.max_by("user_id", "seen")).first()[0]
    products = visits.groupBy("product").agg(F.count("*").alias("visitors"),
                                             F.max(F.col("user_id") == F.lit(busiest)).alias("by_busiest"))
    others = visits.where(F.col("user_id") != F.lit(busiest))
    parts = others.groupBy("user_id").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    seen = others.join(parts, "user_id").join(products, "product").select(
        "user_id", "parts", F.struct("product", "visitors", "by_busiest").alias("page"))
    one = seen.select("user_id", F.pmod(F.hash("page.product"), "parts").alias("part"), F.col("page").alias("one"))
    other = seen.select("user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("page").alias("other"))
    pairs = (one.join(other, ["user_id", "part"]).where("one.product < other.product")
             .groupBy("one", "other").agg(F.count("*").alias("shared")))
    shared = F.col("shared") + (F.col("one.by_busiest") & F.col("other.by_busiest")).cast("long")
    similarity = F.col("shared_users") / F.sqrt(F.col("one.visitors").cast("double") * F.col("other.visitors"))
    similar = pairs.withColumn("shared_users", shared).where("shared_users >= 2").withColumn("similarity", similarity)
    both = F.array(F.struct(F.col("one.product").alias("product"), F.col("other.product").alias("similar_product")),
                   F.struct(F.col("other.product").alias("product"), F.col("one.product").alias("similar_product")))
    nearest = Window.partitionBy("product").orderBy(F.desc("similarity"), "similar_product")
    return (similar.select(F.inline(both), "shared_users", "similarity").withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= top).select("product", "rank", "similar_product", "shared_users", "similarity"))


# Reference SQL (DuckDB) over ``gold``.
SIMILAR_PRODUCTS_SQL = """
, seen AS (
    SELECT DISTINCT trim(user_id, ' ') AS u, rtrim(regexp_extract(lower(payload_page), '^[^?#]*'), '/') AS p
    FROM gold WHERE user_id IS NOT NULL),
visits AS (SELECT *, count(*) OVER (PARTITION BY p) AS n FROM seen WHERE starts_with(p, '/product/')),
pairs AS (
    SELECT a.p AS product, b.p AS similar_product, count(*) AS shared_users,
        count(*) / sqrt(any_value(a.n)::DOUBLE * any_value(b.n)) AS similarity
    FROM visits a JOIN visits b ON a.u = b.u AND a.p <> b.p GROUP BY a.p, b.p HAVING count(*) >= 2)
SELECT product, (row_number() OVER (PARTITION BY product ORDER BY similarity DESC, similar_product))::INTEGER AS rank,
    similar_product, shared_users, similarity
FROM pairs QUALIFY rank <= 5"""
