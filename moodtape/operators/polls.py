"""Convert forum and price API responses into records for the landing zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    inline,
    lit,
    lower,
    map_entries,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import MapType, StringType, VariantType

from moodtape.defaults import CURRENCY, POLLED_POST_SOURCE, POST_FEED, PRICE_FEED
from moodtape.functions.columns import once
from moodtape.functions.documents import parse_json_object
from moodtape.functions.numbers import parse_number
from moodtape.functions.times import from_epoch, format_iso_timestamp

_JSON_OBJECT_TYPE = MapType(StringType(), VariantType())


def post_records(submissions: DataFrame, by_subreddit: bool = False) -> DataFrame:
    """Convert submissions to post records, with ``polled_at`` and the ``source`` landing folder.

    With ``by_subreddit``, each subreddit gets its own source, null if the subreddit is missing.
    """
    subreddit_folder = concat(lit(f"{POST_FEED}/"), lower(nullif("subreddit", lit(""))))
    return submissions.select(
        (subreddit_folder if by_subreddit else lit(POLLED_POST_SOURCE)).alias("source"),
        "polled_at",
        "id",
        "title",
        col("selftext").alias("text"),
        "subreddit",
        format_iso_timestamp(from_epoch("created_utc")).alias("timestamp"),
        col("score").alias("upvotes"),
        "num_comments",
    )


def read_quotes(payloads: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Parse each ``{coin: {currency: price}}`` payload into two arrays, null if it is malformed.

    ``ticks`` holds the coins quoted in ``currency``, sorted by name, with a null price for
    non-numeric quotes. ``skipped`` lists the payload's remaining keys.
    """

    def extract_quote(entry: Column) -> Column:
        price = try_variant_get(entry["value"], f"$['{currency}']", "variant")
        return struct(entry["key"].alias("coin"), to_json(price).alias("price"))

    def parse_tick(quote: Column) -> Column:
        price = parse_number(quote["price"])
        return struct(quote["coin"].alias("coin"), price.alias("price_usd"))

    quotes = transform(
        map_entries(parse_json_object("payload", _JSON_OBJECT_TYPE)), extract_quote
    )
    ticks = transform(
        F.filter("_quotes", lambda quote: quote["price"].isNotNull()), parse_tick
    )
    skipped = F.filter("_quotes", lambda quote: quote["price"].isNull())["coin"]
    return (
        payloads.withColumn("_quotes", once(quotes))
        .withColumns({"ticks": sort_array(ticks), "skipped": skipped})
        .drop("_quotes")
    )


def tick_records(quotes: DataFrame) -> DataFrame:
    """Return one tick per quoted coin, with its poll metadata and ``source`` landing folder."""
    timestamped_df = quotes.withColumn("timestamp", format_iso_timestamp("polled_at"))
    ticks = timestamped_df.select("poll_id", "polled_at", inline("ticks"), "timestamp")
    return ticks.withColumn("source", concat(lit(f"{PRICE_FEED}/"), "coin"))


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Return one row per malformed payload, empty payload or entry that lacks the currency."""
    reason = (
        when(col("ticks").isNull(), "unreadable_payload")
        .when(col("member").isNotNull(), "no_such_currency")
        .when(size("ticks") == 0, "no_quotes")
    )
    return (
        quotes.withColumn("member", explode_outer("skipped"))
        .select("poll_id", "polled_at", "member", reason.alias("reason"), "payload")
        .where(col("reason").isNotNull())
    )
