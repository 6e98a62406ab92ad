"""A lasting archive of the posts that searches returned, each post once per hashtag.

Every run appends files of new posts to the archive's folder, one subfolder per hashtag; nothing is
rewritten. Each post carries the search that found it first, so the archive alone tells what is new,
and a search that is given again, also after a run that stopped half-way, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEARCH_SIZE = 100    # posts that a search asks for
FOUND = ["fetched_at", "response_id", "position", "created_at", "text"]
ARCHIVE_SCHEMA = ("tag STRING, post STRING, fetched_at TIMESTAMP, response_id BIGINT, position INT, "
                  "created_at STRING, text STRING, folder STRING")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived posts. A search without posts has one row without ``position``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def identified(posts: DataFrame) -> DataFrame:
    """Name each post by its id or, where it has none, by its place in the search that returned it."""
    place = F.concat_ws(":", "response_id", F.coalesce("position", F.lit(-1)))
    return posts.withColumn("post", F.coalesce(F.col("status_id").cast("string"), place))


def add_posts(posts: DataFrame, path: str) -> DataFrame:
    """Append those of ``posts`` that the archive in ``path`` lacks, and return the archive.

    ``posts`` has ``tag, post`` and the columns of ``FOUND``. Of copies the one found first stays.
    """
    spark = posts.sparkSession
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.mode("append").partitionBy("folder").parquet(path)
    new = posts.join(read_archive(spark, path).select("tag", "post"), ["tag", "post"], "left_anti")
    first = new.groupBy("tag", "post").agg(F.min(F.struct(*FOUND)).alias("found")).select("tag", "post", "found.*")
    order = ["tag", "fetched_at", "response_id", "position"]
    # Ranges of tag and time give each folder few files and split those of a hot hashtag.
    (first.repartitionByRange(*order).withColumn("folder", F.col("tag")).sortWithinPartitions("folder", *order)
     .write.mode("append").partitionBy("folder").parquet(path))
    return read_archive(spark, path)


def search_report(posts: DataFrame, archive: DataFrame) -> DataFrame:
    """What each search of ``posts`` added to ``archive``, and whether posts before it may be missing.

    A full search that returned no post of an earlier one leaves a gap of unknown size between them.
    Searches are taken in order of ``fetched_at, response_id``; archived ones that aren't in ``posts`` count too.
    """
    search = ["tag", "fetched_at", "response_id"]
    finders = archive.select("tag", "post", F.struct("fetched_at", "response_id").alias("finder"))
    seen = F.col("status_id").isNotNull() & (F.col("finder") < F.struct("fetched_at", "response_id"))
    returned = posts.join(finders, ["tag", "post"]).groupBy(*search).agg(
        F.count("position").alias("n_posts"), F.bool_or(seen).alias("meets_earlier"))
    added = archive.groupBy(*search).agg(F.count("position").alias("n_new"))
    searches = returned.join(added, search, "full").fillna(0, "n_new").withColumn("day", F.to_date("fetched_at"))

    # Running sums by day first: no task has to hold all searches for one hashtag.
    days = Window.partitionBy("tag").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = searches.groupBy("tag", "day").agg(F.sum("n_new").alias("new"), F.count(F.lit(1)).alias("searches")).select(
        "tag", "day", *(F.coalesce(F.sum(name).over(days), F.lit(0)).alias(f"{name}_before") for name in ("new", "searches")))
    within = Window.partitionBy("tag", "day").orderBy("fetched_at", "response_id")
    return searches.join(before, ["tag", "day"]).select(
        "response_id", "tag", "n_posts", "n_new",
        (F.col("new_before") + F.sum("n_new").over(within)).alias("n_archived"),
        ((F.col("n_posts") >= SEARCH_SIZE) & ~F.col("meets_earlier")
         & (F.col("searches_before") + F.row_number().over(within) > 1)).alias("may_miss")).where("n_posts is not null")
